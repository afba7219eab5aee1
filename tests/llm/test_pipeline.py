"""Tests for each stage of the corpus pipeline."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowtide.sources.datasets import load
from rowtide.workspace import materialize
from tests.llm.support import random_text, with_clashes
from tests.support import make_df, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    docs_df = with_clashes(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "score", "removed_lines", "copies"
    )
    pq.write_table(docs_df.toArrow(), corpus_dir / "documents.parquet")
    pq.write_table(
        make_df(spark, labels, "doc_id bigint, toxic int").toArrow(),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input documents and each stage's output by name. The toxic text is synthetic."""
    rng = Random(0)
    texts = {n: f"{random_text(rng, 20)}\n{random_text(rng, 20)}" for n in range(200)}
    texts |= {n: f"{random_text(rng, 30)} blockhead" for n in range(200, 240)}
    long_text = random_text(rng, 30_000)
    texts |= {
        300: texts[0],
        301: long_text,
        302: f"{long_text} more",
        303: None,
        304: "",
        None: "no id",
    }
    rows = [
        (n, text, None, [None, "a", "b", "b"][(n or 0) % 4], None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n >= 200)) for n in range(100, 230)]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows + rows[5:6], labels
    )

    results = {"documents": (docs_df := load(spark, corpus_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, corpus_dir))
    return results


def ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_tuples(df.select("doc_id")))


def test_all_stages_except_last_preserve_schema(stages):
    *upstream_dfs, _ = stages.values()
    assert all(df.dtypes == stages["documents"].dtypes for df in upstream_dfs)


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert ids(stages["documents"]) - ids(stages["toxicity"]) == Counter(
        range(200, 240)
    )


def test_line_dedup_removes_duplicate_lines_and_updates_n_chars(stages):
    before_df, after_df = (
        stages[name].select("doc_id", "text") for name in ("toxicity", "line_dedup")
    )
    assert ids(before_df) == ids(after_df) and collect_tuples(
        after_df.exceptAll(before_df)
    ) == [(300, "")]
    assert stages["line_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_near_dedup_keeps_one_document_per_group(stages):
    dropped = ids(stages["line_dedup"]) - ids(stages["simhash_near_dedup"])
    assert dropped == Counter([5, 302, 303, 304])


def test_packing_includes_every_sampled_copy(stages):
    copy_counts = ids(stages["mixing"])
    assert (
        max(copy_counts.values()) == 3
        and copy_counts.keys() <= ids(stages["simhash_near_dedup"]).keys()
    )
    assert ids(stages["packing"].filter("start = 0")) == copy_counts


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()

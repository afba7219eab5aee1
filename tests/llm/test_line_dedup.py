"""Tests for deduplicating chunks of lines against a pure-Python reference implementation."""

from itertools import combinations
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rowtide.llm import plans
from rowtide.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from rowtide.session import tuned
from rowtide.sources.datasets import load
from tests.llm.support import (
    documents,
    executed_plan,
    preserves_conflicting_columns,
    random_text,
    with_clashes,
)
from tests.support import row_multiset, collect_tuples

LINES = st.lists(
    st.sampled_from([b"", b" ", *(b"line %d" % n for n in range(30))]), min_size=1
)


def reference_line_dedup(rows, chunking=ChunkingConfig()):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.encode().split(b"\n"), set()
        for start, end in chunking.chunks(lines):
            if tuple(lines[start:end]) in seen:
                removed.update(range(start, end))
            seen.add(tuple(lines[start:end]))
        retained_lines = [line for i, line in enumerate(lines) if i not in removed]
        yield doc_id, b"\n".join(retained_lines).decode(), sorted(removed)


def repeated_lines(texts, word_threshold=50):
    """Yield each text's indices of non-blank lines in duplicate spans, found by brute force.

    Only spans with more than ``word_threshold`` words count as duplicates.
    """
    seen = set()
    for lines in texts:
        duplicate_indices = set()
        for start, end in combinations(range(len(lines) + 1), 2):
            span = "\n".join(lines[start:end])
            if span in seen and len(span.split()) > word_threshold:
                duplicate_indices.update(
                    i for i in range(start, end) if lines[i].strip()
                )
            seen.add(span)
        yield sorted(duplicate_indices)


def removed_lines(spark, texts):
    deduped_df = remove_repeated_chunks(
        documents(spark, enumerate(map("\n".join, texts)))
    )
    return [removed for _, _, removed in sorted(collect_tuples(deduped_df))]


def test_short_line_repeated_100_times_keeps_first_occurrence(spark):
    texts = [[f"above {n}", *[f"again {n}"] * 100, f"below {n}"] for n in range(20)]
    assert (
        removed_lines(spark, texts)
        == [*repeated_lines(texts)]
        == [[*range(2, 101)]] * 20
    )


def test_removes_entire_duplicate_multiline_passage_between_short_lines(spark):
    rng = Random(0)
    passages = [[random_text(rng, 12) for _ in range(5)] for _ in range(100)]
    texts = [
        [random_text(rng, 5), *passage, random_text(rng, 5)] for passage in passages * 2
    ]
    expected = [[]] * 100 + [[1, 2, 3, 4, 5]] * 100
    assert removed_lines(spark, texts) == [*repeated_lines(texts)] == expected


def test_removes_all_duplicate_passages_without_false_positives():
    rng = Random(0)
    for _ in range(2000):
        pool = [
            "",
            " " * 90,
            *(random_text(rng, length) for length in (1, 2, 9, 12, 13, 14, 25, 51)),
        ]
        span, *context = (rng.choices(pool, k=rng.randrange(9)) for _ in range(5))
        texts = [context[0] + span + context[1], context[2] + span + context[3]]
        deduped_rows = reference_line_dedup(enumerate(map("\n".join, texts)))
        for row, required, allowed in zip(
            deduped_rows, repeated_lines(texts), repeated_lines(texts, 0)
        ):
            doc_id, _, removed = row
            assert (
                {*required}
                <= {n for n in removed if texts[doc_id][n].strip()}
                <= {*allowed}
            )


@given(LINES, LINES, st.integers(1, 4))
def test_chunk_boundaries_are_shift_invariant(prefix, lines, window):
    chunking = ChunkingConfig(window=window)
    shifted = {
        boundary - len(prefix) for boundary in chunking.boundaries(prefix + lines)
    }
    assert {boundary for boundary in shifted if boundary >= window} == {
        boundary for boundary in chunking.boundaries(lines) if boundary >= window
    }


@given(LINES)
def test_chunks_have_multiple_non_blank_lines_and_cover_input(lines):
    chunks = ChunkingConfig().chunks(lines)
    assert all(
        sum(bool(line.strip()) for line in lines[start:end]) >= 2
        for start, end in chunks
    )
    covered = {i for start, end in chunks for i in range(start, end)}
    assert len(covered) == (
        len(lines) if sum(bool(line.strip()) for line in lines) >= 2 else 0
    )


@given(LINES, LINES, LINES, LINES)
def test_removes_entire_duplicate_span_between_long_lines(
    prefix_a, prefix_b, body, suffix
):
    span = [b"opening " * 11, *body[1:], b"closing " * 11]
    texts = [[*prefix_a, *span, b"the end"], [*prefix_b, *span, *suffix]]
    _, (_, _, removed) = reference_line_dedup(
        enumerate(b"\n".join(text).decode() for text in texts)
    )
    assert set(removed) >= set(range(len(prefix_b), len(prefix_b) + len(span)))


def test_removes_duplicate_block_at_any_offset_and_preserves_unique_lines(spark):
    rng = Random(0)
    block = [random_text(rng, 5) for _ in range(30)]
    passage = random_text(rng, 51)
    unique_lines = [[random_text(rng, 5) for _ in range(n % 7 + 2)] for n in range(200)]
    texts = [
        [*lines[1:], *block, lines[0], "Share this", lines[0] + "!", passage]
        for lines in unique_lines
    ]
    df = documents(spark, enumerate(map("\n".join, texts)))
    (_, first_text, _), *other_rows = sorted(collect_tuples(remove_repeated_chunks(df)))
    assert first_text.split("\n") == texts[0]
    for doc_id, text, _ in other_rows:
        lines = set(text.split("\n"))
        assert {*unique_lines[doc_id], "Share this"} <= lines and passage not in lines
        assert len(lines & {*block}) <= 8


def test_dataset_dedup_matches_reference_and_reuses_shuffle(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    df = load(spark, dataset_dir, "documents")
    input_rows = collect_tuples(df.select("doc_id", "text"))
    output_rows = collect_tuples(plans.deduplicated_lines(spark, dataset_dir))
    assert row_multiset(output_rows) == row_multiset(reference_line_dedup(input_rows))
    input_lines, output_lines = (
        {line for row in rows for line in row[1].split("\n")}
        for rows in (input_rows, output_rows)
    )
    assert input_lines - {""} == output_lines - {""}
    with tuned(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = remove_repeated_chunks(df)
        for projected_df in (deduped_df, deduped_df.select("source", F.length("text"))):
            assert "ReusedExchange [row" in executed_plan(projected_df)


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    class ConstantHashConfig(ChunkingConfig):
        def digest(self, chunk):
            return 0

    df = documents(spark, enumerate(["a\nb", "c\nd", "a\nb", "a\nB"]))
    deduped_df = remove_repeated_chunks(
        df, chunking=ConstantHashConfig(), report_column=None
    )
    assert row_multiset(deduped_df) == row_multiset(
        enumerate(["a\nb", "c\nd", "", "a\nB"])
    )


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    text = "\n".join(f"line {n} " * 15 for n in range(8))
    df = spark.range(0, 30_000, 1, 8).select(
        expr("nullif(id % 3, 2) AS doc_id"), lit(text).alias("text")
    )
    counts_df = remove_repeated_chunks(df).groupBy("doc_id", "text").count()
    assert row_multiset(counts_df) == row_multiset(
        [(0, text, 10_000), (1, "", 10_000), (None, "", 10_000)]
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        (None, "é\n🌿", ""),
        *[(1, "é\n🌿", "é\n🌿")] * 2,
        (2, None, None),
        (3, "", ""),
        *[(n, "\n \n\n", "\n \n\n") for n in (4, 5)],
        (6, long_text, long_text),
        (7, long_text, ""),
        (7, "same id", "same id"),
    ]
    df = with_clashes(
        documents(spark, [case[:2] for case in cases]), "removed_lines", "cut"
    )
    deduped_df = remove_repeated_chunks(df)
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        case[::2] for case in cases
    )
    assert deduped_df.columns == df.columns and preserves_conflicting_columns(
        deduped_df
    )
    assert remove_repeated_chunks(df.limit(0)).isEmpty()

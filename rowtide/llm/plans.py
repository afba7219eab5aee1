"""Pipelines that run the corpus operators with production parameters on a directory of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from rowtide.llm import chat, toxicity
from rowtide.llm.embedding_dedup import find_near_duplicate_vectors
from rowtide.llm.extraction import extract_main_text
from rowtide.llm.factorization import FactorizationMachine
from rowtide.llm.line_dedup import remove_repeated_chunks
from rowtide.llm.mixing import SourceMixture, cyclic_weights, word_count
from rowtide.llm.neighbours import PermutationIndex
from rowtide.llm.packing import pack_documents
from rowtide.llm.simhash import find_near_duplicate_groups
from rowtide.llm.tokens import Vocabulary
from rowtide.llm.url_filter import apply_url_rules
from rowtide.sources.datasets import load
from rowtide.workspace import materialize

SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])

URL_RULES_SQL = """
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
"""


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> FactorizationMachine:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    return toxicity.train(
        documents, load(spark, data_dir, "labels").filter(~is_held_out())
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag whether its label was held out."""
    documents = load(spark, data_dir, "documents")
    scored_df = toxicity.score(
        documents, train_toxicity_model(spark, documents, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return counts and hashes of their reparsed turns and loss text."""
    formatted_df = chat.format_conversations(turns)
    loss_texts = F.filter("segments", lambda segment: segment.loss).text
    parsed_df = formatted_df.withColumns(
        {
            "turns": chat.parse_chatml(col("text")),
            "loss_text": array_join(
                transform(loss_texts, lambda t: chat.CHATML.unescape(t)), ""
            ),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "is_valid",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that appear in an earlier document, and report the removed lines."""
    return remove_repeated_chunks(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.9 and mark each group's first as kept."""
    groups = find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    size = word_count(col("text")).alias("size")
    doc_sizes = materialize(
        load(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    mixed_df = SourceMixture.plan(
        doc_sizes, SOURCE_WEIGHTS, size=col("size")
    ).with_copies(doc_sizes)
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = load(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 checksum of their token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return piece_digests(
        pack_documents(load(spark, data_dir, "documents"), load_default_vocabulary())
    ).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as allowed or blocked based on its URL."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, spark.sql(URL_RULES_SQL).toDF("verdict", "host", "path")
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN ({URL_RULES_SQL}) r(verdict, host, path)
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r GROUP BY vec_id
"""

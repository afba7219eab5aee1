"""Near-duplicate document detection using SimHash.

Texts are read once to compute their fingerprints. The fingerprints are then deduplicated, so a
large group of duplicates adds no search cost; `gray_index` finds edges between the distinct ones.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from rowtide.llm.components import with_component_min
from rowtide.llm.frames import HotKeys, row_key, unwrap_rows, wrap_rows
from rowtide.llm.gray_index import find_hamming_edges
from rowtide.workspace import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split only on ASCII whitespace. A text shorter than
    a shingle is treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the `simhash` of a text column, treating null as empty text."""

    @arrow_udf("long")
    def simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(t.as_py() or b"", shingle_words) for t in texts), pa.int64()
        )

    return simhashes(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its group.

    Groups are connected components, with an edge between fingerprints at Hamming distance at most
    ``max_distance``. Null and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows and ids are preserved. ``component_id`` is null only if all ids in the group are.
    """
    fingerprint_col = fingerprint(col(text_column), shingle_words)
    fingerprints = materialize(
        documents.select(col(id_column).alias("id"), fingerprint_col.alias("node"))
    )
    nodes, groups = _group_fingerprints(fingerprints, col("id"), max_distance)
    hot_keys = HotKeys.of(nodes, "node", fingerprints.count())
    return hot_keys.join(fingerprints, groups, spread_by=["id"]).select(
        col("id").alias(id_column),
        col("node").alias("fingerprint"),
        col("lowest").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row with the minimum id per `find_near_duplicate_groups` group."""
    key = row_key(documents, id_column, text_column)
    fingerprint_col = fingerprint(col(text_column), shingle_words)
    fingerprints = materialize(
        documents.select(key.alias("key"), fingerprint_col.alias("node"))
    )
    _, groups = _group_fingerprints(fingerprints, col("key"), max_distance)
    canonical_keys = groups.filter("first = lowest").select(col("first").alias("key"))
    return unwrap_rows(
        wrap_rows(documents, key=key)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "semi")
    )


def _group_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints and their connected component assignments.

    Both have ``first``, the minimum ``sort_key`` per fingerprint. The assignments also have
    ``lowest``, the minimum across the component.
    """
    counts_df = fingerprints.groupBy("node").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    nodes = materialize(counts_df)
    edges = find_hamming_edges(nodes.select("node"), max_distance)
    return nodes, with_component_min(nodes.drop("copies"), edges, "first")

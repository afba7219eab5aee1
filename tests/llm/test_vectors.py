"""Tests for hash-partitioning embeddings into blocks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col

from rowtide.llm.vectors import hash_into_blocks


@pytest.mark.parametrize(("width", "expected"), [(64, 1), (4096, 4)])
def test_block_count_grows_with_vector_dimension(spark, width, expected):
    vectors_df = spark.range(2048).withColumn(
        "vector", array_repeat(col("id").cast("float"), width)
    )
    blocks_df, num_blocks = hash_into_blocks(vectors_df, col("id"), 8192)
    sizes = [size for (size,) in blocks_df.select(F.size("members")).collect()]
    assert num_blocks == len(sizes) == expected
    assert sum(sizes) == 2048 and max(sizes) < 1.2 * 2048 / expected

"""Streaming file sources on the shared file system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.paths import SharedPath


def file_stream(input_dir: SharedPath, schema: StructType) -> DataFrame:
    """Stream rows from Parquet files arriving in ``input_dir`` or its subdirectories."""
    input_dir.make_folder()
    return input_dir.spark.readStream.schema(schema).parquet(
        str(input_dir), recursiveFileLookup=True
    )


def path_stream(location: SharedPath) -> DataFrame:
    """Stream the ``path`` of each file at or under ``location`` without opening the files."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    reader = location.spark.readStream.format("binaryFile").schema(binary_file_schema)
    # Use a glob pattern so the location can be either a single file or a directory.
    path = str(location).rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]", recursiveFileLookup=True).select(
        "path"
    )

"""Manage small files and directories on the cluster's shared file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

_OBJECT_STORES = {"s3", "s3a", "s3n", "gs", "oss", "wasb", "wasbs"}

_created_paths: set[str] = set()


@dataclass(frozen=True)
class SharedPath:
    """A path on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> SharedPath:
        return (
            SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}") if name else self
        )

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including its scheme."""
        return SharedPath(self.spark, self._system.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    @property
    def has_atomic_rename(self) -> bool:
        """False on object stores, which rename a directory by copying its files one by one."""
        return self.uri.partition(":")[0].lower() not in _OBJECT_STORES

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. Never overwrites."""
        temp_path = SharedPath(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        _created_paths.add(temp_path.uri)
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            temp_path.move_to(self)
        except FileExistsError:
            temp_path.remove()
            raise

    def new_child(self, prefix: str) -> SharedPath:
        """Return a unique child path owned by this process.

        Only owned paths can be moved or removed.
        """
        child = self / f"{prefix}-{uuid.uuid4().hex[:12]}"
        _created_paths.add(child.uri)
        return child

    @property
    def is_own(self) -> bool:
        """Whether this process created the path or one of its ancestors with `new_child`."""
        parts = self.uri.split("/")
        prefixes = ("/".join(parts[: depth + 1]) for depth in range(len(parts)))
        return any(prefix in _created_paths for prefix in prefixes)

    def move_to(self, target: SharedPath) -> None:
        self._require_own()
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
        _created_paths.discard(self.uri)

    def remove(self) -> None:
        self._require_own()
        self._system.delete(self._path, True)
        _created_paths.discard(self.uri)

    def _require_own(self) -> None:
        if not self.is_own:
            raise PermissionError(f"{self} was not made by this run")

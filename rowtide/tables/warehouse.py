"""Catalog registration for tables, so Spark SQL can query them by qualified name."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping

from rowtide.operators.keyed import DELETED_COLUMN
from rowtide.paths import SharedPath
from rowtide.tables.commits import Commit, Partition, partition_of
from rowtide.tables.spec import TableSpec
from rowtide.tables.table import COMMIT, RANK, WRITE, Table, stored_schema
from rowtide.workspace import is_scratch

LOCATION_PROPERTY = "rowtide.location"


class Warehouse:
    """A directory of tables, laid out as ``namespace/table``.

    The directory is the source of truth. Creating or opening a table also registers it in the
    session catalog, so this works with or without a metastore.
    """

    def __init__(self, root: SharedPath):
        self.spark = root.spark
        self.root = root.absolute()

    def create_table(self, name: str, spec: TableSpec) -> Table:
        """Create the namespace and table if they do not exist. Existing ones are left unchanged."""
        return self._enter(name, Table.create(self._location(name), spec))

    def table(self, name: str) -> Table:
        """Open an existing table, or raise `TableNotFound`."""
        return self._enter(name, Table(self._location(name)))

    def sql_name(self, name: str) -> str:
        """Register an existing table and return the Spark SQL name for its latest snapshot."""
        self.table(name)
        return name

    def _location(self, name: str) -> SharedPath:
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"expected a name like namespace.table, got {name!r}")
        return self.root / name.lower().replace(".", "/")

    def _enter(self, name: str, table: Table) -> Table:
        view = _CatalogView(name, table)
        commit = table.commit()
        if not self.spark.catalog.tableExists(name):
            namespace = name.partition(".")[0].lower()
            namespace_dir = quoted(str(self.root / namespace))
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {namespace_dir}"
            )
            view.create(commit)
        else:
            properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            registered_location = properties.get(LOCATION_PROPERTY, "")
            if registered_location != str(table.location) and not is_scratch(
                registered_location
            ):
                raise ValueError(f"{name} already names another table in this catalog")
            view.refresh(commit)
        table.listeners.append(view.refresh)
        return table


def quoted(text: str | None) -> str:
    """Return ``text`` as an escaped Spark SQL string literal, or NULL for None."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} = {quoted(value)}" for name, value in properties.items()
    )


class _CatalogView:
    """Exposes a table in the catalog as a view over an external table of its data files.

    The view selects the directories of one commit and hides the metadata columns. It is replaced
    atomically, so SQL readers never see a partial commit.
    """

    def __init__(self, name: str, table: Table):
        self._name = name
        self._table = table
        self._sql = table.spark.sql
        self._entered: dict[str, set[Partition]] = {}

    def create(self, commit: Commit) -> None:
        query = _current_rows_sql(commit, self._enter_folders(commit))
        self._sql(
            f"CREATE VIEW IF NOT EXISTS {self._name} {self._properties(commit)} AS {query}"
        )

    def refresh(self, commit: Commit) -> None:
        query = _current_rows_sql(commit, self._enter_folders(commit))
        # Unlike CREATE OR REPLACE, ALTER VIEW never leaves the view temporarily missing.
        self._sql(f"ALTER VIEW {self._name} AS {query}")
        self._sql(f"ALTER VIEW {self._name} SET {self._properties(commit)}")

    def _properties(self, commit: Commit) -> str:
        properties = {
            **commit.spec.properties,
            LOCATION_PROPERTY: str(self._table.location),
        }
        return f"TBLPROPERTIES ({format_properties(properties)})"

    def _enter_folders(self, commit: Commit) -> str:
        """Register the commit's partitions with the external table and return that table's name."""
        partition_cols = [
            WRITE,
            *(transform.name for transform in commit.spec.partitioning),
        ]
        columns = [
            f"`{c.name}` {c.dataType.simpleString()}"
            for c in stored_schema(commit.spec)
        ]
        definition = (
            f"({', '.join(columns)}) USING parquet "
            f"PARTITIONED BY ({', '.join(f'`{c}` string' for c in partition_cols)}) "
            f"LOCATION {quoted(str(self._table.data))}"
        )
        ext_table = (
            f"{self._name}_files_{hashlib.sha256(definition.encode()).hexdigest()[:8]}"
        )
        if ext_table not in self._entered:
            self._sql(f"CREATE TABLE IF NOT EXISTS {ext_table} {definition}")

        def to_clauses(partitions: Iterable[Partition]) -> Iterable[str]:
            for values in partitions:
                pairs = (
                    f"`{c}` = {quoted(value)}"
                    for c, value in zip(partition_cols, values)
                )
                yield f"PARTITION ({', '.join(pairs)})"

        current = _catalog_partitions([commit])
        if added := current - self._entered.get(ext_table, set()):
            self._sql(
                f"ALTER TABLE {ext_table} ADD IF NOT EXISTS {' '.join(to_clauses(added))}"
            )
        self._entered[ext_table] = current
        if commit.operation == "expire":
            registered = {
                partition_of(r[0])
                for r in self._sql(f"SHOW PARTITIONS {ext_table}").collect()
            }
            if expired := registered - _catalog_partitions(self._table.history()):
                self._sql(
                    f"ALTER TABLE {ext_table} DROP IF EXISTS {', '.join(to_clauses(expired))}"
                )
        return ext_table


def _catalog_partitions(commits: Iterable[Commit]) -> set[Partition]:
    return {
        partition_of("/".join(folder))
        for commit in commits
        for folder in commit.folders
    }


def _current_rows_sql(commit: Commit, files: str) -> str:
    """Build the SQL equivalent of `Table.read` over the external table ``files``."""
    spec = commit.spec
    columns = ", ".join(f"`{name}`" for name in spec.columns)
    key = ", ".join(f"`{name}`" for name in spec.key)
    partition_args = "".join(f", coalesce(`{t.name}`, '')" for t in spec.partitioning)

    def build_scan(is_pending: bool) -> str:
        predicates = ["false"]
        for write in commit.writes:
            if write.is_pending == is_pending:
                paths = (
                    "/".join(v or "" for v in partition_of(f)) for f in write.folders
                )
                predicates.append(
                    f"{WRITE} = {quoted(partition_of(write.name)[0])} "
                    f"AND concat_ws('/'{partition_args}) IN ({', '.join(map(quoted, paths))})"
                )
        return f"(SELECT * FROM {files} WHERE {' OR '.join(predicates)})"

    if not any(write.is_pending for write in commit.writes):
        return f"SELECT {columns} FROM {build_scan(False)}"
    return f"""
        SELECT {columns} FROM {build_scan(False)} LEFT ANTI JOIN {build_scan(True)} USING ({key})
        UNION ALL
        SELECT {columns} FROM (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {COMMIT} DESC) AS {RANK}
            FROM {build_scan(True)})
        WHERE {RANK} = 1 AND NOT {DELETED_COLUMN}"""

"""Parquet warehouse tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are durable. Every write
therefore goes to a new folder, and a job commits by saving a small versioned JSON manifest of each
table's folders. A job that fails before committing has no effect and is safe to retry.
Files are never deleted; :meth:`Store.unused_folders` lists the folders a retention job may purge.
"""

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.functions.clock import utc_now
from flightmart.sources.files import FileSystemClient, escape_glob
from flightmart.sources.views import replace_views, table_sql

type RowFilter = Callable[[DataFrame], DataFrame]

TARGET = "target_table"

_VIEWS = "catalog views"

# Matches the relative path of a data folder, as recorded in the manifest: table/write=id[/key=value...]
_FOLDER_PATTERN = r"[^/]+/write=[^/]+(?:/[^/=]+=[^/]*)*"


class ConflictError(RuntimeError):
    """Two jobs modified the same table concurrently. The later job committed nothing and can be retried."""


class Store:
    """A collection of tables under one root folder. Each table supports concurrent readers alongside one writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystemClient(spark, self.root)
        self._draft: dict[str, Any] | None = None
        self._last_seen = 0

    @contextmanager
    def edit(self) -> Iterator["Store"]:
        """Yield a transaction on the current snapshot and commit its changes atomically on exit.

        Any exception discards the changes, including the :class:`ConflictError` raised if another job
        has since modified one of the same tables. Nested calls join the enclosing transaction.
        """
        if self._draft is not None:
            yield self
            return
        base = self._listing()
        txn = self._at(copy.deepcopy(base))
        yield txn
        if txn._draft != base:
            self._publish(base, txn._draft)

    def __contains__(self, table: str) -> bool:
        return table in self._listing()["tables"]

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._listing()["tables"])

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, relative to the root."""
        return list(self._entry(table)["folders"])

    def partitioning(self, table: str) -> list[str]:
        """Return the table's partition columns, or an empty list if the table does not exist."""
        return list(self._entry(table)["partition_by"]) if table in self else []

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``folders``. Later commits do not affect the result."""
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        paths = [
            self._pattern(folder)
            for folder in (entry["folders"] if folders is None else folders)
        ]
        if not entry["partition_by"]:
            return self.spark.read.schema(schema).parquet(*paths)
        return (
            self.spark.read.schema(schema)
            .load(paths, "parquet", basePath=f"{self.root}/{table}")
            .drop("write")
        )

    def get(self, table: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return self.read(table) if table in self else None

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        with self.edit() as txn:
            txn._declare(table, schema, schema.names, ())

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        columns: Sequence[str] | None = None,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as read back from storage.

        ``columns`` and ``partition_by`` apply only to a new table. Extra columns in ``rows`` are
        written and returned, but are not visible to readers of the table.
        ``options`` are passed to the Parquet writer.
        """
        with self.edit() as txn:
            entry = txn._declare(
                table, rows.schema, columns or rows.columns, partition_by
            )
            folder, written_df = txn._write(
                table, rows, entry["partition_by"], options or {}
            )
            entry["folders"].append(folder)
        return written_df

    def replace(self, table: str, rows: DataFrame, **kwargs: Any) -> DataFrame:
        """Create or replace a table, with the same arguments as :meth:`append`. The rows may come from that table."""
        with self.edit() as txn:
            txn.forget(table)
            return txn.append(table, rows, **kwargs)

    def append_each(
        self, rows: DataFrame, target: Column, tables: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Append each row to the unpartitioned table named by ``target``, in a single pass.

        ``tables`` maps each table name to its columns. Returns all rows as read back from storage, with
        their target in the ``TARGET`` column, including rows whose target is not in ``tables``.
        """
        with self.edit() as txn:
            entries = {
                table: txn._declare(table, rows.schema, columns, ())
                for table, columns in tables.items()
            }
            folder, written_df = txn._write(
                "-".join(tables), rows.withColumn(TARGET, target), [TARGET], {}
            )
            for table, entry in entries.items():
                entry["folders"] += txn._find(f"{folder}/{TARGET}={table}")
        return written_df

    def extract(self, table: str, condition: Column) -> DataFrame:
        """Delete the rows matching ``condition`` from a table and return them."""
        keep_condition = ~condition.eqNullSafe(True)
        return self.split_off(
            table,
            lambda rows: rows.filter(condition),
            lambda rows: rows.filter(keep_condition),
        )

    def split_off(
        self, table: str, delete_filter: RowFilter, keep_filter: RowFilter
    ) -> DataFrame:
        """Delete and return the rows selected by ``delete_filter``. ``keep_filter`` must select all other rows.

        Only the partitions or appended batches that contain deleted rows are rewritten.
        """
        with self.edit() as txn:
            file_counts = (
                delete_filter(txn.read(table).select("*", "_metadata.file_path"))
                .groupBy("file_path")
                .count()
            )
            folder_counts = file_counts.groupBy(
                F.regexp_extract("file_path", f"({_FOLDER_PATTERN})/[^/]+$", 1)
            ).sum("count")
            affected_folders = [
                unquote(folder) for folder, _ in folder_counts.collect()
            ]
            rows = txn.read(table, affected_folders)
            if affected_folders:
                txn._entry(table)["folders"] = sorted(
                    set(txn._leaves(table)) - set(affected_folders)
                )
                txn.append(table, keep_filter(rows))
        return delete_filter(rows)

    def merge_newest(self, table: str, num_folders: int, *sort_cols: str) -> None:
        """Compact the table's last ``num_folders`` folders into one, globally sorted by ``sort_cols``."""
        with self.edit() as txn:
            folders = txn.folders(table)
            rows = (
                txn.read(table, folders[-num_folders:])
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
            )
            txn._entry(table)["folders"] = folders[:-num_folders]
            txn.append(table, rows)

    def keep_views(self, database: str, queries: Mapping[str, str]) -> None:
        """Maintain a catalog view for every table and query. Queries reference tables with ``{table}`` placeholders.

        Every later commit also points the views at the new folders. If a job fails between the commit and the view
        refresh, the views stay stale until the next commit or until this method is called again.
        """
        view_config = {"database": database, "queries": dict(queries)}
        if self.bookmark(_VIEWS) == view_config and self._draft is None:
            self._at(self._listing())._update_views()
        self.set_bookmark(_VIEWS, view_config)

    def forget(self, *tables: str) -> None:
        """Drop tables from the manifest without deleting their files."""
        with self.edit() as txn:
            for table in tables:
                txn._listing()["tables"].pop(table, None)

    def bookmark(self, job: str, default: Any = None) -> Any:
        """Return an incremental job's saved position, or ``default`` if it has none."""
        return self._listing()["bookmarks"].get(job, default)

    def set_bookmark(self, job: str, position: Any) -> None:
        """Save a job's position as a JSON value. Inside a transaction, it commits atomically with the job's output."""
        with self.edit() as txn:
            txn._listing()["bookmarks"][job] = position

    def unused_folders(self) -> list[str]:
        """List data folders that were replaced or never committed. Purge them only while no job is running."""
        referenced = {
            folder
            for entry in self._listing()["tables"].values()
            for folder in entry["folders"]
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unused(pattern: str) -> Iterator[str]:
            for folder in sorted(set(self._find(pattern)) - referenced):
                yield from (
                    find_unused(f"{folder}/*=*")
                    if folder in ancestors
                    else [f"{self.root}/{folder}"]
                )

        return list(find_unused("*/write=*"))

    def _at(self, manifest: dict[str, Any]) -> "Store":
        snapshot = copy.copy(self)
        snapshot._draft = manifest
        return snapshot

    def _listing(self) -> dict[str, Any]:
        if self._draft is not None:
            return self._draft
        if version := self._newest_version():
            return json.loads(self._files.read_text(self._version_file(version)))
        return {"version": 0, "tables": {}, "bookmarks": {}}

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        version, step, growing = self._last_seen, 1, True
        while step:
            if self._files.exists(self._version_file(version + step)):
                version += step
            else:
                growing = False
            step = step * 2 if growing else step // 2
        self._last_seen = version
        return version

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _publish(self, base: dict[str, Any], updated: dict[str, Any]) -> None:
        """Commit a new manifest by applying the changes between ``base`` and ``updated`` to the latest version."""
        while True:
            latest = self._listing()
            merged = {
                key: _three_way_merge(base[key], updated[key], latest[key])
                for key in ("tables", "bookmarks")
            }
            merged["version"] = latest["version"] + 1
            with suppress(FileExistsError):
                self._files.create(
                    self._version_file(merged["version"]), json.dumps(merged).encode()
                )
                break
        # A refresh can overwrite a concurrent commit's newer views, so repeat until the manifest stops changing.
        last_synced = None
        while _VIEWS in merged["bookmarks"] and merged != last_synced:
            self._at(merged)._update_views(
                forgotten=base["tables"].keys() - merged["tables"].keys()
            )
            last_synced, merged = merged, self._listing()

    def _update_views(self, forgotten: Iterable[str] = ()) -> None:
        root = self._files.qualified(self.root)
        tables = {
            table: table_sql(
                root,
                self._leaves(table),
                StructType.fromJson(entry["schema"]),
                entry["partition_by"],
            )
            for table, entry in self._listing()["tables"].items()
        }
        replace_views(
            self.spark, tables=tables, dropped=forgotten, **self.bookmark(_VIEWS)
        )

    def _leaves(self, table: str) -> list[str]:
        """Return the leaf folders that directly contain the table's data files."""
        folders = self.folders(table)
        depth = len(self.partitioning(table))
        if not depth:
            return folders
        return [
            leaf
            for folder in folders
            for leaf in self._find(folder + "/*=*" * (1 + depth - folder.count("/")))
        ]

    def _entry(self, table: str) -> dict[str, Any]:
        entry = self._listing()["tables"].get(table)
        if entry is None:
            raise LookupError(f"{self.root} holds no table {table}")
        return entry

    def _declare(
        self,
        table: str,
        input_schema: StructType,
        columns: Sequence[str],
        partition_by: Sequence[str],
    ) -> dict[str, Any]:
        """Get or create the table's manifest entry and validate ``input_schema`` against it."""
        schema = StructType([input_schema[column] for column in columns]).jsonValue()
        new_entry = {
            "schema": schema,
            "partition_by": list(partition_by),
            "folders": [],
        }
        entry = self._listing()["tables"].setdefault(table, new_entry)
        declared_fields = {
            field.simpleString() for field in StructType.fromJson(entry["schema"])
        }
        if missing_fields := declared_fields - {
            field.simpleString() for field in input_schema
        }:
            raise ValueError(
                f"rows for {table} lack {', '.join(sorted(missing_fields))}"
            )
        return entry

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        options: Mapping[str, str],
    ) -> tuple[str, DataFrame]:
        folder = f"{name}/write={utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}"
        )
        return folder, self.spark.read.schema(rows.schema).parquet(
            self._pattern(folder)
        )

    def _pattern(self, folder: str) -> str:
        return escape_glob(f"{self.root}/{folder}")

    def _find(self, pattern: str) -> list[str]:
        paths = self._files.matching(f"{escape_glob(self.root)}/{pattern}")
        return [re.search(f"{_FOLDER_PATTERN}$", path).group() for path in paths]


def _three_way_merge(
    base: dict[str, Any], ours: dict[str, Any], theirs: dict[str, Any]
) -> dict[str, Any]:
    changes = {
        name: ours.get(name) for name in base | ours if ours.get(name) != base.get(name)
    }
    if conflicts := [name for name in changes if theirs.get(name) != base.get(name)]:
        raise ConflictError(f"another job has changed {', '.join(conflicts)}")
    return {
        name: value for name, value in (theirs | changes).items() if value is not None
    }

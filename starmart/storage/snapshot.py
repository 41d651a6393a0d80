"""Versioned Parquet tables that are published together in one atomic commit.

Writes only add new folders. A small versioned manifest lists each table's files, and readers use
the latest manifest, so a partial load is never visible::

    <path>/_versions/0000000002.json
    <path>/<table>/<write id>/part-*.parquet

Earlier versions stay readable until ``retention`` vacuums them or their files are expired externally.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence, Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starmart.operators.filtering import build_range_filter
from starmart.operators.lookup import Lookup
from starmart.operators.ordering import range_partition_and_sort
from starmart.session import get_conf_bytes, map_concurrently
from starmart.storage import files
from starmart.storage.scratch import materialize, read_parquet, new_scratch_path

RESULT_TABLE = "result"
_WRITES_PER_COMPACTION = 32
_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


def _validate_name(name: str) -> str:
    if not _FOLDER_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a folder: use letters, digits, '_' and '-'."
        )
    return name


def _to_relative_path(file_uri: str) -> str:
    return "/".join(file_uri.split("/")[-3:])


def _find_files_with_keys(
    target_df: DataFrame, keys: Lookup
) -> tuple[set[str], Lookup]:
    """Return the files containing any of the keys, and the keys to delete from those files.

    Most keys in a large batch are usually new, so the existing ones may be few enough to broadcast.
    """
    in_range_df = target_df.filter(build_range_filter(keys.table, keys.on[0]))
    key_files_df = in_range_df.select(
        *keys.on, col("_metadata.file_path").alias("_file")
    )
    # Before a shuffle join, deduplicate to one row per key and file to avoid skew.
    matched_df = keys.join(
        key_files_df if keys.is_small else key_files_df.distinct(),
        "left_semi",
        keys_like=keys.table,
    )
    if not keys.is_small:
        matched_df = materialize(matched_df)
        keys = Lookup(matched_df.select(*keys.on), keys.on)
    return {
        _to_relative_path(row[0])
        for row in matched_df.select("_file").distinct().collect()
    }, keys


class Snapshot:
    """A published version of the tables at a path (latest by default), plus this writer's pending changes.

    ``notes`` holds small JSON metadata, such as the batches applied so far. It is committed with
    the tables, so the two are always consistent. A single writer is expected; ``publish`` fails
    if a concurrent writer has committed first.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        if version and self.is_freed(version):
            raise FileNotFoundError(
                f"The files of version {version} at {self.path} have been freed."
            )
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(files.read_text(spark, self._manifest_path(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """Read the table's current state. Later changes do not affect the returned DataFrame."""
        if table not in self:
            raise FileNotFoundError(
                f"No table {table} has been published at {self.path}."
            )
        return self._scan(table, self._tables[table]["paths"])

    def clear(self) -> None:
        """Drop all tables and notes from the next version without deleting any data files."""
        self._tables, self.notes = {}, {}

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return it, read back from storage."""
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "paths": [self._write(table, rows)],
        }
        return self.read(table)

    def replace_once(
        self, table: str, load_id: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Overwrite the table idempotently, reusing a completed write with the same ``load_id`` if one exists."""
        prefix = f"{_validate_name(load_id)}."
        attempts = [
            name
            for name in files.list_names(self.spark, f"{self.path}/{table}")
            if name.startswith(prefix)
        ]
        completed = [
            name
            for name in attempts
            if files.exists(self.spark, f"{self.path}/{table}/{name}/_SUCCESS")
        ]
        if completed:
            folder = f"{table}/{completed[0]}"
            df = self.spark.read.parquet(files.escape_glob(f"{self.path}/{folder}"))
        else:
            df = build_df()
            folder = self._write(table, df, prefix)
        self._tables[table] = {"schema": df.schema.jsonValue(), "paths": [folder]}
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return the new rows read back from storage."""
        if table not in self:
            return self.replace(table, rows)
        folder = self._write(table, self._conformed(table, rows))
        self._add_files(table, folder)
        return self._scan(table, [folder])

    def merge(
        self,
        table: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        retire: DataFrame | None = None,
    ) -> None:
        """Delete existing rows that match ``retire`` on ``key_columns``, then insert ``rows``.

        ``retire`` defaults to ``rows``, which makes this an upsert. It is read more than once,
        so it should be materialized.

        Only files containing a deleted row are rewritten. Finding them relies on min/max data skipping
        on the first key column, so new rows are sorted by it and stored separately from retained rows.
        """
        if table not in self:
            self.replace(table, range_partition_and_sort(rows, key_columns))
            return
        touched_files, delete_keys = _find_files_with_keys(
            self.read(table),
            Lookup(
                (rows if retire is None else retire).select(*key_columns), key_columns
            ),
        )
        retained_df = delete_keys.join(
            self._scan(table, sorted(touched_files)), "left_anti"
        )
        # A broadcast join preserves row order, but a shuffle join requires sorting again.
        retained_df = (
            retained_df
            if delete_keys.is_small
            else range_partition_and_sort(retained_df, key_columns)
        )
        inserts_df = range_partition_and_sort(self._conformed(table, rows), key_columns)
        self._add_files(
            table,
            self._write(table, inserts_df.unionByName(retained_df)),
            in_place_of=touched_files,
        )
        self._tables[table]["order"] = list(key_columns)

    def compact(self, table: str, sort_columns: Sequence[str] = ()) -> None:
        """Compact a table's small files, sorting by ``sort_columns`` or else by the last merge keys."""
        size_threshold = (
            get_conf_bytes(
                self.spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
            )
            // 8
        )
        small_files = {
            path
            for path, size in self.data_files(table).items()
            if size < size_threshold
        }
        if len(small_files) > 1:
            df = self._scan(table, sorted(small_files))
            sort_columns = sort_columns or self._tables[table].get("order")
            compacted_df = (
                range_partition_and_sort(df, sort_columns)
                if sort_columns
                else df.hint("rebalance")
            )
            self._add_files(
                table, self._write(table, compacted_df), in_place_of=small_files
            )
        self._tables[table]["writes"] = 0

    def compact_when_due(self) -> None:
        """Compact tables whose appends and merges since the last compaction have reached the threshold."""
        for table, entry in self._tables.items():
            if entry.get("writes", 0) >= _WRITES_PER_COMPACTION:
                self.compact(table)

    def data_files(self, table: str) -> dict[str, int]:
        """Return the size of each of a table's data files, keyed by path relative to the snapshot root."""
        paths = set(self._tables[table]["paths"])
        return {
            f"{folder}/{name}": size
            for folder in {"/".join(path.split("/")[:2]) for path in paths}
            for name, size in files.get_file_sizes(
                self.spark, f"{self.path}/{folder}"
            ).items()
            if folder in paths or f"{folder}/{name}" in paths
        }

    def publish(self) -> None:
        """Atomically commit all pending changes, making them visible to new readers."""
        manifest = json.dumps(
            {"tables": self._tables, "notes": self.notes}, default=str
        )
        try:
            files.create_text_file(
                self.spark, self._manifest_path(self.version + 1), manifest
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another writer has published to {self.path} in the meantime."
            ) from error
        self.version += 1

    def mark_freed(self) -> None:
        """Mark this version as freed so it can no longer be opened. Call before deleting its files."""
        files.create_text_file(
            self.spark, f"{self._manifest_path(self.version)}.freed", ""
        )

    def is_freed(self, version: int) -> bool:
        """Return whether a version has been marked as freed and can no longer be opened."""
        return files.exists(self.spark, f"{self._manifest_path(version)}.freed")

    def _add_files(
        self, table: str, folder: str, in_place_of: Set[str] = frozenset()
    ) -> None:
        """Add a folder to the manifest, replacing ``in_place_of``. Only folders that lose files are expanded."""
        entry = self._tables[table]
        affected_folders = set(entry["paths"]) & {
            path.rpartition("/")[0] for path in in_place_of
        }
        listed_files = (
            map(
                _to_relative_path,
                files.get_input_files(self._scan(table, sorted(affected_folders))),
            )
            if affected_folders
            else []
        )
        entry["paths"] = [
            *sorted({*entry["paths"], *listed_files} - affected_folders - in_place_of),
            folder,
        ]
        entry["writes"] = entry.get("writes", 0) + 1

    def _latest_version(self) -> int:
        """Binary search the contiguous versions for the latest, to avoid listing a stream's thousands of manifests."""

        def is_unpublished(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"]).toNullable()

    def _conformed(self, table: str, rows: DataFrame) -> DataFrame:
        schema = self._schema(table)
        return rows.select(*schema.names).to(schema)

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        return read_parquet(
            self.spark, self._schema(table), [f"{self.path}/{path}" for path in paths]
        )

    def _write(self, table: str, rows: DataFrame, prefix: str = "") -> str:
        name = files.write_new_folder(
            rows, f"{self.path}/{_validate_name(table)}", prefix
        )
        return f"{table}/{name}"


def ensure_tables(
    spark: SparkSession,
    path: str | None,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> Snapshot:
    """Return the snapshot at ``path`` (or in scratch space), building and publishing any missing tables."""
    snapshot = Snapshot(spark, path or new_scratch_path(spark, "tables"))
    missing_tables = [name for name in builders if name not in snapshot]
    if missing_tables:
        map_concurrently(
            spark, lambda name: snapshot.replace(name, builders[name]()), missing_tables
        )
        snapshot.publish()
    return snapshot


def save_result(rows: DataFrame, path: str | None) -> DataFrame:
    """Overwrite and publish the result table at ``path``, and return it read back from storage.

    If ``path`` is None, the rows are materialized in scratch space instead.
    """
    if path is None:
        return materialize(rows)
    snapshot = Snapshot(rows.sparkSession, path)
    result_df = snapshot.replace(RESULT_TABLE, rows)
    snapshot.publish()
    return result_df


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest result that ``save_result`` published at ``path``."""
    return Snapshot(spark, path).read(RESULT_TABLE)

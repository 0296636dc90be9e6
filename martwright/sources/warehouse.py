"""Warehouse storage: Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A numbered JSON commit then lists the folders that make
up each table, along with job state such as the watermark. Readers use the latest commit, so
uncommitted writes from a failed run are never visible and no recovery is needed.
"""

from __future__ import annotations

import json
import random
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import timedelta
from typing import Any, NamedTuple, NotRequired, TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr

from martwright.operators.sieve import BloomFilter, bloom_semi_join_filter
from martwright.operators.skew import semi_join_filter
from martwright.operators.versions import flag_newer, drop_superseded
from martwright.session import (
    DENSE_CODEC,
    SharedResultCache,
    map_concurrently,
    job_scratch,
    new_scratch_path,
)
from martwright.sources.buckets import BucketLayout
from martwright.sources.files import Folder
from martwright.sources.lease import Lease, get_lease_expiry, kept_alive, new_lease
from martwright.sources.tables import to_ddl

LEASE_MINUTES_SETTING = "spark.martwright.leaseMinutes"
DEFAULT_LEASE_MINUTES = 0.5
FIRST_PAUSE_SECONDS = 0.05
LONGEST_PAUSE_SECONDS = 1.0
# Above this many parts, a merge compacts the newest ones. It skips a part with more than `SIZE_STEP`
# times the rows of all later parts combined, so a large table is rewritten only as it grows.
MAX_PARTS = 8
SIZE_STEP = 4
# Broadcast up to this many changed keys, so that the table itself is read without a shuffle.
BROADCAST_KEYS = 500_000
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True}

# A row-level filter or lookup that selects a subset of a table's rows and may add columns.
RowFilter = Callable[[DataFrame], DataFrame]


class ConcurrentRunError(RuntimeError):
    """Another run holds the warehouse lease or has taken it over."""


class SchemaChangeError(RuntimeError):
    """The schema of the incoming rows does not match the stored table."""


class UpsertResult(NamedTuple):
    offered: int
    applied: int


class Part(TypedDict):
    """A folder of Parquet files, bucketed if large, and the table version it produces.

    If present, `replacing` lists every key in this part that also exists in an earlier part.
    """

    folder: str
    rows: int
    version: int
    buckets: int
    replacing: NotRequired[Part]


class StoredTable(TypedDict):
    schema: str
    key: list[str]
    layout: list[list[str]]
    parts: list[Part]


class Commit:
    """A snapshot of the tables and job state at one commit, isolated from later commits.

    Each write increments a table's version and adds a part. A row supersedes any row with the same
    key in earlier parts.
    """

    def __init__(self, warehouse: Warehouse, number: int, manifest: dict[str, Any]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.tables: dict[str, StoredTable] = dict(manifest.get("tables", {}))
        self.state: dict[str, Any] = dict(manifest.get("state", {}))
        self.lease: Lease | None = manifest.get("lease")
        self._once = SharedResultCache()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def _table(self, name: str) -> StoredTable:
        if name not in self:
            raise LookupError(
                f"the warehouse at {self.warehouse.root} has no table {name}"
            )
        return self.tables[name]

    def _layout(self, name: str) -> BucketLayout:
        return BucketLayout(*self._table(name).get("layout", ()))

    def _folders(self, name: str, part: Part, near: DataFrame | None) -> list[str]:
        folder = f"{self.warehouse.root}/{part['folder']}"
        if near is None or part.get("buckets", 1) == 1:
            return [folder]
        pattern = self._layout(name).folders_with(near, part["buckets"])
        return (
            [f"{folder}/{pattern}"]
            if Folder(self.spark, folder).has_any(pattern)
            else []
        )

    def _scan(
        self, name: str, parts: Sequence[Part], near: DataFrame | None = None
    ) -> DataFrame:
        folders = [
            folder for part in parts for folder in self._folders(name, part, near)
        ]
        if not folders:
            return self._scan(name, parts[-1:]).limit(0)
        schema = f"{self._table(name)['schema']}, _version int"
        # Parts are immutable, so their files only need to be listed once.
        return self._once(
            tuple(folders),
            lambda: self.spark.read.schema(schema).parquet(
                *folders, **RECURSIVE_READ_OPTIONS
            ),
        )

    def _current(
        self,
        name: str,
        parts: Sequence[Part],
        only: RowFilter | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        df = self._scan(name, parts, near)
        key_cols = self._table(name)["key"]
        df = only(df) if only else df
        if not (key_parts := _replacement_key_parts(parts)):
            return df
        # Only prune on key columns: an update to any other column may move the row to a different bucket.
        newer_df = self._scan(
            name,
            key_parts,
            near if near is not None and set(near.columns) <= set(key_cols) else None,
        )
        if only or _is_broadcastable(key_parts):
            return drop_superseded(
                df,
                broadcast(newer_df) if _is_broadcastable(key_parts) else newer_df,
                key_cols,
                "_version",
            )
        bloom_filter = BloomFilter(newer_df.select(*key_cols))
        return bloom_filter.rejected(df).union(
            drop_superseded(bloom_filter.passed(df), newer_df, key_cols, "_version")
        )

    def _among(self, name: str, keys_df: DataFrame) -> RowFilter:
        return (
            semi_join_filter(keys_df)
            if _is_broadcastable(self._table(name)["parts"])
            else bloom_semi_join_filter(keys_df)
        )

    def _parts_after(self, name: str, since: int) -> list[Part]:
        return [part for part in self._table(name)["parts"] if part["version"] > since]

    def version(self, name: str) -> int:
        """Return the number of writes that changed a table, or 0 if it does not exist."""
        return self.tables[name]["parts"][-1]["version"] if name in self else 0

    def read(
        self, name: str, only: RowFilter | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows of a table.

        `only` is applied directly after the scan, so filtered-out rows are never shuffled. If every row it keeps
        matches a known set of keys, pass those keys as `near` to enable bucket pruning.
        """
        return self._current(name, self._table(name)["parts"], only, near).drop(
            "_version"
        )

    def rows_of(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of `keys_df` on all of its columns."""
        return self.read(name, self._among(name, keys_df), keys_df)

    def changes(self, name: str, since: int) -> DataFrame:
        """Return the current rows written after table version `since`, without reading older parts."""
        parts = self._parts_after(name, since)
        if not parts:
            return self.written(name).limit(0)
        return (
            self._current(name, parts).filter(col("_version") > since).drop("_version")
        )

    def has_few_changes(self, name: str, since: int) -> bool:
        """Check from metadata whether the rows written after table version `since` are few enough to broadcast."""
        return _is_broadcastable(self._parts_after(name, since))

    def unchanged(
        self, name: str, since: int, of: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows that are not in `changes`, optionally restricted to the keys in `of`."""
        is_unchanged = col("_version") <= since
        row_filter = (
            None
            if of is None
            else lambda df: df.filter(is_unchanged).transform(self._among(name, of))
        )
        return (
            self._current(name, self._table(name)["parts"], row_filter, of)
            .filter(is_unchanged)
            .drop("_version")
        )

    def written(self, name: str) -> DataFrame:
        """Return a raw scan of a table, which may include superseded rows."""
        return self._scan(name, self._table(name)["parts"]).drop("_version")

    def rows_written(self, name: str) -> int:
        """Return the row count of `written` from metadata, without scanning the table."""
        return _rows(self._table(name)["parts"])


def _rows(parts: Sequence[Part]) -> int:
    return sum(part["rows"] for part in parts)


def _is_broadcastable(parts: Sequence[Part]) -> bool:
    return _rows(parts) <= BROADCAST_KEYS


def _replacement_key_parts(parts: Sequence[Part]) -> list[Part]:
    """Return the parts to scan for keys that may supersede rows in earlier parts."""
    return [
        key_part
        for part in parts[1:]
        if (key_part := part.get("replacing", part))["rows"]
    ]


class Run(Commit):
    """The warehouse's single writer. It reads its own writes; other readers see them after `commit`."""

    def __init__(self, base: Commit, lease: Lease):
        self._committed = {"tables": base.tables, "state": base.state}
        super().__init__(base.warehouse, base.number, self._committed)
        self.lease = lease

    def _write_part(
        self, name: str, df: DataFrame, version: int, layout: BucketLayout
    ) -> Part:
        """Write a part. Large parts are written twice, as the bucket count is only known after the first write."""
        root = self.warehouse.root
        observation = Observation()
        folder, bucketed_folder = (
            f"{name}/{self.number + 1:08d}-{uuid.uuid4().hex[:12]}" for _ in range(2)
        )
        df.observe(observation, expr("count(*) AS rows")).write.parquet(
            f"{root}/{folder}", compression=DENSE_CODEC
        )
        row_count = observation.get["rows"]
        if (num_buckets := layout.buckets_for(self.spark, row_count)) > 1:
            layout.write(
                self.spark.read.parquet(f"{root}/{folder}"),
                f"{root}/{bucketed_folder}",
                num_buckets,
            )
            Folder(self.spark, root).discard(folder)
            folder = bucketed_folder
        return {
            "folder": folder,
            "rows": row_count,
            "version": version,
            "buckets": num_buckets,
        }

    def _write_next_part(self, name: str, df: DataFrame, layout: BucketLayout) -> Part:
        version = self.version(name) + 1
        return self._write_part(
            name, df.selectExpr("*", f"{version} AS _version"), version, layout
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        layout: BucketLayout = BucketLayout(),
    ) -> int:
        """Overwrite a table with `df` and return the number of rows written."""
        self.tables[name] = {
            "schema": to_ddl(dict(df.dtypes)),
            "key": list(key_cols),
            "layout": list(map(list, layout)),
            "parts": [self._write_next_part(name, df, layout)],
        }
        return self.rows_written(name)

    def merge(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> int:
        """Insert or update the rows of `df` by the unique, non-null key `key_cols`, and return the row count.

        Only the incoming rows are written; files holding the other rows are left untouched.
        """
        if name not in self:
            return self.replace(
                name,
                df,
                key_cols,
                BucketLayout(found_by=key_cols[:1], sorted_by=key_cols),
            )
        self._require_schema(name, df)
        part = self._write_next_part(name, df, self._layout(name))
        if part["rows"]:
            table = self.tables[name]
            self.tables[name] = {**table, "parts": [*table["parts"], part]}
            self._limit_parts(name)
        return part["rows"]

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        version_col: str,
        target_filter: RowFilter,
    ) -> UpsertResult:
        """Merge the rows of `df` (one per key) whose `version_col` is newer than the stored version.

        `target_filter` must keep every stored row that has an incoming key at the same or a later version.
        Only those rows can block an update, so the cost scales with the change set rather than the table.
        """
        if name not in self:
            applied_count = self.merge(name, df, key_cols)
            return UpsertResult(applied_count, applied_count)
        observation = Observation()
        flagged_df = flag_newer(
            df, target_filter(self.written(name)), key_cols, version_col
        ).observe(observation, count("*").alias("rows"))
        applied_count = self.merge(
            name, flagged_df.filter("is_newer").drop("is_newer"), key_cols
        )
        self.list_replaced(name)
        return UpsertResult(observation.get["rows"], applied_count)

    def list_replaced(self, name: str) -> None:
        """Persist the keys that may supersede existing rows, if there are too many merged keys to broadcast.

        Most merged rows are inserts. Without this list, every read would have to identify the updates again.
        """
        table = self._table(name)
        parts = list(table["parts"])
        key_cols = table["key"]
        pending_indices = [
            index for index in range(1, len(parts)) if "replacing" not in parts[index]
        ]
        for index in sorted(pending_indices, key=lambda index: -parts[index]["rows"]):
            if _is_broadcastable(_replacement_key_parts(parts)):
                break
            part = parts[index]
            part_df = self._scan(name, [part])
            earlier_keys_df = self._scan(name, parts[:index]).select(*key_cols)
            keys_df = (
                BloomFilter(
                    BloomFilter(part_df.select(*key_cols)).passed(earlier_keys_df)
                )
                .passed(part_df)
                .select(*key_cols, "_version")
            )
            parts[index] = {
                **part,
                "replacing": self._write_part(
                    name, keys_df, part["version"], BucketLayout()
                ),
            }
        self.tables[name] = {**table, "parts": parts}

    def require_columns(self, name: str, df: DataFrame) -> None:
        """Raise `SchemaChangeError` unless the stored table has every column of `df` with the same type."""
        if missing_cols := dict(
            sorted(set(df.dtypes) - set(self.written(name).dtypes))
        ):
            raise SchemaChangeError(
                f"{name} is stored without ({to_ddl(missing_cols)}); rebuild it in full"
            )

    def _require_schema(self, name: str, df: DataFrame) -> None:
        stored_schema = self._table(name)["schema"]
        incoming_schema = to_ddl(dict(df.dtypes))
        if stored_schema != incoming_schema:
            raise SchemaChangeError(
                f"{name} is stored with ({stored_schema}), not ({incoming_schema}); rebuild it in full"
            )

    def compact(self, name: str, start_index: int = 0) -> None:
        """Compact the parts from `start_index` onwards into one, preserving the table's rows and version."""
        table = self._table(name)
        retained_parts = table["parts"][:start_index]
        parts_to_compact = table["parts"][start_index:]
        if len(parts_to_compact) > 1:
            part = self._write_part(
                name,
                self._current(name, parts_to_compact),
                self.version(name),
                self._layout(name),
            )
            self.tables[name] = {**table, "parts": [*retained_parts, part]}

    def settle(self, name: str) -> None:
        """Compact a table if it has too many changes to be read without a shuffle."""
        if not _is_broadcastable(self._table(name)["parts"][1:]):
            self.compact(name)

    def _limit_parts(self, name: str) -> None:
        parts, start_index = self.tables[name]["parts"], 0
        if len(parts) <= MAX_PARTS:
            return
        while start_index < MAX_PARTS - 1 and parts[start_index][
            "rows"
        ] > SIZE_STEP * _rows(parts[start_index + 1 :]):
            start_index += 1
        self.compact(name, start_index)

    def alias(self, name: str, alias_name: str) -> None:
        """Expose a table's current contents under a second name, without copying data."""
        self.tables[alias_name] = self._table(name)

    def commit(self, **log: dict) -> None:
        """Atomically publish the tables, the job state and any log entries (keyed by kind)."""
        manifest = {"tables": dict(self.tables), "state": dict(self.state)}
        self._append({**manifest, "lease": self.lease, "log": log})
        self._committed = manifest

    def release(self) -> None:
        """Release the lease and discard uncommitted changes."""
        with suppress(ConcurrentRunError):
            self._append(self._committed)

    def _append(self, manifest: dict) -> None:
        if not self.warehouse.commits.create_once(
            _commit_file(self.number + 1), json.dumps(manifest)
        ):
            raise ConcurrentRunError(
                f"another run has taken over {self.warehouse.root}"
            )
        self.number += 1


def _commit_file(number: int) -> str:
    return f"{number:08d}.json"


class Warehouse:
    """Tables and their commit log in a folder shared by all executors. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.commits, self._heartbeats = (
            Folder(spark, f"{self.root}/{name}") for name in ("commits", "heartbeats")
        )

    def exists(self) -> bool:
        return self.commits.has(_commit_file(1))

    def at(self, number: int) -> Commit:
        """Return the snapshot at the given commit. Commit 0 is the empty warehouse."""
        return Commit(
            self,
            number,
            json.loads(self.commits.read_text(_commit_file(number))) if number else {},
        )

    def latest(self) -> Commit:
        # Commit numbers are contiguous, so an exponential search finds the latest without listing the whole log.
        latest_number, step = 0, 1
        while step:
            if self.commits.has(_commit_file(latest_number + step)):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return self.at(latest_number)

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    def log(self, kind: str, schema: str, number: int | None = None) -> DataFrame:
        """Read log entries of one kind with the given schema, from all commits or only from commit `number`."""
        path = f"{self.root}/commits/{_commit_file(number) if number else ''}"
        commits_df = self.spark.read.schema(
            f"log struct<{kind} struct<{schema}>>"
        ).json(path)
        return commits_df.filter(f"log.{kind} IS NOT NULL").select(f"log.{kind}.*")

    def hold(
        self, name: str, lease: timedelta, timeout: timedelta = timedelta(0)
    ) -> Run:
        """Acquire the write lease for the duration `lease`. Use `run` to also renew and release it.

        If another run holds the lease, poll its heartbeat. A dead run's lease expires within one lease period and is
        then taken over. If the holder is alive, wait up to `timeout` and then raise `ConcurrentRunError`. A retry
        with the same `name` takes over immediately; if the earlier run is still alive, its next commit is rejected.
        """
        deadline = time.time() + timeout.total_seconds()
        backoff_seconds = FIRST_PAUSE_SECONDS
        initial_expiry = None
        while True:
            base = self.latest()
            expiry = (
                get_lease_expiry(base.lease, self._heartbeats)
                if base.lease and base.lease["run"] != name
                else 0
            )
            initial_expiry = initial_expiry or expiry
            if expiry <= time.time():
                with suppress(ConcurrentRunError):
                    run = Run(base, new_lease(name, lease))
                    run.commit()
                    return run
            elif expiry != initial_expiry and time.time() >= deadline:
                raise ConcurrentRunError(
                    f"run {base.lease['run']} is writing to {self.root}"
                )
            time.sleep(random.uniform(backoff_seconds / 2, backoff_seconds))
            backoff_seconds = min(2 * backoff_seconds, LONGEST_PAUSE_SECONDS)

    @contextmanager
    def run(
        self, name: str | None = None, timeout: timedelta = timedelta(0)
    ) -> Iterator[Run]:
        """Acquire the write lease with `hold` and keep it until the block exits or the process dies."""
        lease = timedelta(
            minutes=float(
                self.spark.conf.get(LEASE_MINUTES_SETTING, str(DEFAULT_LEASE_MINUTES))
            )
        )
        run = self.hold(name or uuid.uuid4().hex, lease, timeout)
        try:
            with kept_alive(run.lease, lease, self._heartbeats), job_scratch(
                self.spark
            ):
                yield run
        finally:
            run.release()

    def compact(self) -> None:
        """Compact every table into one part, so that reads are plain scans. Aliases continue to share files."""
        with self.run() as run:
            tables_by_folders = defaultdict(list)
            for name, table in run.tables.items():
                tables_by_folders[
                    tuple(part["folder"] for part in table["parts"])
                ].append(name)
            map_concurrently(
                self.spark,
                (names[0] for names in tables_by_folders.values()),
                run.compact,
            )
            for name, *aliases in tables_by_folders.values():
                for alias in aliases:
                    run.alias(name, alias)
            run.commit()

    def unused_folders(self) -> list[str]:
        """List the folders of parts that were replaced or never committed, for a retention policy to expire.

        The library never deletes them itself, since readers of older commits may still need them.
        """
        commit = self.latest()
        parts = [part for table in commit.tables.values() for part in table["parts"]]
        referenced_folders = {
            entry["folder"]
            for part in parts
            for entry in (part, part.get("replacing", part))
        }
        root = Folder(self.spark, self.root)
        candidate_folders = (
            f"{table}/{part}"
            for table in commit.tables
            for part in root.names(f"{table}/*")
            if int(part.partition("-")[0]) <= commit.number
        )
        return [
            f"{self.root}/{folder}"
            for folder in candidate_folders
            if folder not in referenced_folders
        ]

"""Versioned Parquet storage with atomic multi-table commits.

A writer stages its files in a new directory under the store root, then adds a numbered commit file
listing the directories of every table. Readers use the latest commit, so they never see files from
an incomplete write, and earlier versions remain readable. Files are never overwritten.

    <root>/_commits/000000000007.json
    <root>/v7-<random>/<table>-0/part-*.parquet

Tables used for key lookups have the same bucketing in all their directories. Spark can then join
and aggregate them on that key without a shuffle; only the other side of a lookup is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.frames import project, union
from changefold.sources.buckets import read_buckets, write_buckets
from changefold.sources.filesystem import FileSystem, ManagedFolder
from changefold.sources.tables import write_table

# Number of same-generation directories compacted into one of the next generation. This keeps both
# the directory count and write amplification low for long-running streams.
MERGE_FAN_IN = 16
# Target bucket size. A table gets at least one bucket per core, and is rebucketed once it needs
# twice its current bucket count.
BUCKET_BYTES = 256 * 2**20
_SPARK_MAX_BUCKETS = 100_000
_VIOLATIONS_SHOWN = 10


class CommitConflict(RuntimeError):
    """Raised when another writer commits first. None of the draft's changes are visible."""


class ConstraintViolation(ValueError):
    """Raised when a draft violates a constraint. None of the draft's changes are visible."""


class Store:
    """A directory of versioned tables that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._read_buckets = lru_cache(maxsize=256)(partial(read_buckets, spark))

    def commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    def version(self, number: int) -> Version:
        """Load a committed version. Commits start at 1; version 0 is the empty store."""
        if number == 0:
            return Version(self, 0, {}, {})
        return Version(
            self, number, **json.loads(self.files.read_text(self.commit_path(number)))
        )

    def head(self) -> Version:
        """Find the latest version by exponential search, as commit numbers are contiguous."""
        latest, step = 0, 1
        while step:
            if self.files.exists(self.commit_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return self.version(latest)

    def draft(self) -> Draft:
        """Start a draft of the next version."""
        return Draft(self.head())

    def read(self, table: dict[str, Any]) -> DataFrame:
        """Read a table using its commit metadata."""
        schema = StructType.fromJson(table["schema"])
        paths = [f"{self.root}/{folder['path']}" for folder in table["folders"]]
        if key := tuple(table["bucket_by"]):
            return union(
                *(
                    self._read_buckets(path, schema, key, table["buckets"])
                    for path in paths
                )
            )
        if not table["partition_by"]:
            return self.spark.read.schema(schema).parquet(*paths)
        folder_dfs = (self.spark.read.schema(schema).parquet(path) for path in paths)
        return union(*folder_dfs).selectExpr(*schema.names)


@dataclass(frozen=True)
class Version:
    """A snapshot of a store's tables and job metadata (``notes``) at one commit."""

    store: Store
    number: int
    tables: dict[str, dict[str, Any]]
    notes: dict[str, Any]

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(
                f"version {self.number} of {self.store.root} has no table {name!r}"
            )
        return self.store.read(self.tables[name])

    def find(self, name: str) -> DataFrame | None:
        """Return the table, or ``None`` if it does not exist in this version."""
        return self.table(name) if name in self.tables else None

    def lookup(self, name: str, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Semi join a table bucketed by ``key`` with the keys in ``keys_df``."""
        distinct_keys = self._in_buckets(name, keys_df.select(*key).distinct(), key)
        return self.table(name).join(distinct_keys, list(key), "left_semi")

    def unseen(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Anti join ``rows``, which must be unique by ``key``, with a table bucketed by ``key``."""
        if name not in self.tables:
            return rows
        # Use a left join: Spark would push an anti join below the deduplication and repartition.
        existing_keys = project(self.table(name), *key, _is_known="true")
        joined_df = self._in_buckets(name, rows, key).join(
            existing_keys, list(key), "left"
        )
        return joined_df.filter("_is_known IS NULL").select(*rows.columns)

    def _in_buckets(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Cap partitions at the bucket count, as Spark shuffles the join side that has fewer."""
        num_buckets = self.tables[name]["buckets"]
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            rows.repartition(num_buckets, *key)
            if shuffle_partitions > num_buckets
            else rows
        )

    def added_folder(self, name: str) -> str | None:
        """Return the directory containing only the rows this commit added to a table, if any."""
        latest_path = (
            self.tables[name]["folders"][-1]["path"] if name in self.tables else ""
        )
        if not latest_path.startswith(f"v{self.number}-"):
            return None
        return f"{self.store.root}/{latest_path.partition('/')[0]}/{name}-0"


class Draft:
    """A write transaction for the next version. Unmodified tables and notes carry over.

    Different tables may be written from different threads. As a context manager, it commits on
    success and deletes its staged files if the block raises.
    """

    def __init__(self, base: Version):
        self.base = base
        self.spark = base.store.spark
        self.notes = dict(base.notes)
        self.folder = ManagedFolder(self.spark, base.store.root, f"v{base.number + 1}")
        self._tables = dict(base.tables)
        self._violations: list[DataFrame] = []

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is None:
            self.commit()
        else:
            self.folder.remove()

    def _layout(
        self, name: str, partition_by: str | None, bucket_by: Sequence[str]
    ) -> dict:
        num_buckets = 0
        if bucket_by:
            table = self._tables.get(name, {"buckets": 0, "folders": []})
            size_bytes = sum(folder["bytes"] for folder in table["folders"])
            required = max(
                self.spark.sparkContext.defaultParallelism, size_bytes // BUCKET_BYTES
            )
            required = min(required, _SPARK_MAX_BUCKETS)
            num_buckets = (
                required if required >= 2 * table["buckets"] else table["buckets"]
            )
        return {
            "partition_by": partition_by,
            "bucket_by": list(bucket_by),
            "buckets": num_buckets,
        }

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: dict,
        after: list,
        generation: int,
        partitions: int | None = None,
    ) -> DataFrame:
        store = self.base.store
        path = f"{self.folder.name}/{name}-{generation}"
        full_path = f"{store.root}/{path}"
        if layout["bucket_by"]:
            write_buckets(rows, full_path, layout["bucket_by"], layout["buckets"])
        else:
            write_table(rows, full_path, layout["partition_by"], partitions)
        folder = {
            "path": path,
            "generation": generation,
            "bytes": store.files.size(full_path),
        }
        table = {"schema": rows.schema.toNullable().jsonValue(), **layout}
        self._tables[name] = {**table, "folders": [*after, folder]}
        return store.read({**table, "folders": [folder]})

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        layout = self._layout(name, partition_by, bucket_by)
        return self._write(name, rows, layout, after=[], generation=0)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
        shrink: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partitions: int | None = None,
    ) -> DataFrame:
        """Append ``rows`` to a table and return the written rows.

        ``shrink`` runs during compaction and may drop superseded rows.
        ``partitions`` is an upper bound on distinct partition values, if known; see ``write_table``.
        """
        read = self.base.store.read
        layout = self._layout(name, partition_by, bucket_by)
        if (table := self._tables.get(name)) and table != {**table, **layout}:
            max_generation = table["folders"][0]["generation"]
            self._write(
                name,
                shrink(read(table)),
                layout,
                after=[],
                generation=max_generation + 1,
            )
        existing = self._tables[name]["folders"] if table else []
        written_df = self._write(
            name, rows, layout, existing, generation=0, partitions=partitions
        )
        while True:
            table = self._tables[name]
            older = table["folders"][:-MERGE_FAN_IN]
            candidates = table["folders"][-MERGE_FAN_IN:]
            generation = candidates[-1]["generation"]
            if (
                len(candidates) < MERGE_FAN_IN
                or candidates[0]["generation"] != generation
            ):
                return written_df
            compacted_df = shrink(read({**table, "folders": candidates}))
            self._write(name, compacted_df, layout, older, generation + 1)

    def forbid(self, violations: DataFrame) -> None:
        """Register a check that fails the commit if ``violations`` has rows. Checks share one job."""
        self._violations.append(violations)

    def clear(self) -> None:
        """Drop all tables, notes and checks from this draft. Earlier versions are unaffected."""
        self._tables, self.notes, self._violations = {}, {}, []

    def preview(self) -> Version:
        """Return a snapshot that includes uncommitted changes, visible only to this writer."""
        return Version(
            self.base.store, self.base.number + 1, dict(self._tables), dict(self.notes)
        )

    def commit(self) -> Version:
        """Check constraints, then atomically publish all staged changes."""
        if self._violations:
            sample_df = union(*self._violations).limit(_VIOLATIONS_SHOWN).repartition(1)
            if violations := sample_df.collect():
                self.folder.remove()
                raise ConstraintViolation(
                    "; ".join(str(row.asDict()) for row in violations)
                )
        store, version = self.base.store, self.preview()
        commit_json = json.dumps({"tables": version.tables, "notes": version.notes})
        try:
            store.files.create_text(store.commit_path(version.number), commit_json)
        except FileExistsError as error:
            raise CommitConflict(
                f"{store.root} already has a version {version.number}"
            ) from error
        return version

"""Core change feed definitions: table specs, batch plans, event decisions and output tables."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changefold.frames import project
from changefold.functions.text import is_one_of, string_array_literal

# CDC operations (insert, update, delete) and the possible decisions for an event.
OPS = ("I", "U", "D")
APPLY = "APPLY"
STALE = "STALE"
SUPERSEDED = "SUPERSEDED_IN_BATCH"

# Maps each receipt column to the decision it counts.
DECISION_COUNTS = {"applied": APPLY, "stale": STALE, "superseded": SUPERSEDED}
EVENT_COUNTS = ("raw_events", *DECISION_COUNTS)
STATE_COUNTS = ("state_rows", "active_rows", "deleted_rows")
RECEIPT_COUNTS = (*EVENT_COUNTS, *STATE_COUNTS)

# Columns added by the operators. Source tables must not use these names.
_RESERVED_COLUMNS = frozenset(
    {
        "action",
        "batch_id",
        "batch_ord",
        "decision",
        "is_deleted",
        "is_stored",
        "op",
        "prior",
        "rows_added",
        "superseded",
        "tombstones_added",
        "version",
        "winner",
        "winner_event_id",
    }
)


@dataclass(frozen=True)
class TableSpec:
    """The key, payload and ordering columns of a change feed.

    Every event also has a ``batch_id`` and an ``op``. ``D`` deletes the row; any other op upserts
    the event's payload. Key and position columns must not be null.

    Attributes:
        key: Primary key columns.
        payload: Value columns. Their types must be orderable in Spark.
        position: Columns that order changes, most significant first. The last is the unique event
            ID, which breaks ties.
        position_labels: Aliases for the position columns, stored as ``last_<label>`` in the state
            and ``decided_against_<label>`` in the ledger. Defaults to the column names.
        scope: Columns that distinguish independent tables when several are processed together.
    """

    key: tuple[str, ...]
    payload: tuple[str, ...]
    position: tuple[str, ...]
    position_labels: tuple[str, ...] = ()
    scope: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        columns = (*self.scope, *self.key, *self.payload, *self.position)
        if not self.key or not self.position:
            raise ValueError(
                "a table needs at least one key column and one position column"
            )
        if len(self._labels) != len(self.position):
            raise ValueError("position_labels needs one label per position column")
        if len(set(columns)) != len(columns):
            raise ValueError(f"a column can play only one role: {columns}")
        for name in (*columns, *self._labels):
            if (
                not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name)
                or name.lower() in _RESERVED_COLUMNS
            ):
                raise ValueError(
                    f"{name!r} is reserved or no plain column name; rename the column"
                )

    @property
    def _labels(self) -> tuple[str, ...]:
        return self.position_labels or self.position

    @property
    def event_id(self) -> str:
        return self.position[-1]

    @property
    def row_key(self) -> list[str]:
        return [*self.scope, *self.key]

    @property
    def event_key(self) -> list[str]:
        return [*self.scope, self.event_id]

    @property
    def batch_key(self) -> list[str]:
        return [*self.scope, "batch_id"]

    @property
    def state_position(self) -> list[str]:
        return [f"last_{label}" for label in self._labels]

    @property
    def prior_position(self) -> list[str]:
        return [f"decided_against_{label}" for label in self._labels]

    @property
    def state_values(self) -> list[str]:
        """The non-key columns of the state table."""
        return [*self.payload, "is_deleted", *self.state_position]

    @property
    def ledger_columns(self) -> list[str]:
        decision_columns = ["batch_id", *self.key, "decision", "winner_event_id"]
        return [*self.event_key, *decision_columns, *self.prior_position]

    def within(self, *scope: str) -> TableSpec:
        """Return a copy that treats each value of the ``scope`` columns as an independent table."""
        return replace(self, scope=scope)

    def with_payload(self, *payload: str) -> TableSpec:
        """Return a copy with only the given payload columns, to avoid shuffling unused ones."""
        return replace(self, payload=payload)

    def without_payload(self) -> TableSpec:
        """Return a copy with no payload columns, for operations that only need positions."""
        return self.with_payload()


CATALOG = TableSpec(
    key=("product_id",),
    payload=("name", "price"),
    position=("source_lsn", "event_seq", "event_id"),
    position_labels=("lsn", "seq", "event_id"),
)


class Tables(NamedTuple):
    """Output of applying batches: a row per key, a decision per event and a receipt per batch."""

    state: DataFrame
    ledger: DataFrame
    receipts: DataFrame


@dataclass(frozen=True)
class BatchPlan:
    """The declared batches of a feed, in processing order.

    A plan is configuration, like the contract that defines it, and can be any length. It is sent to
    executors as a hash set or broadcast table, so the per-row cost is independent of plan size.
    """

    ids: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(set(self.ids)) != len(self.ids):
            raise ValueError("a plan declares each batch once")

    @classmethod
    def from_table(cls, batches_df: DataFrame) -> BatchPlan:
        """Build a plan from a DataFrame with ``batch_id`` and ``batch_ord`` columns."""
        rows = batches_df.orderBy("batch_ord", "batch_id").collect()
        return cls(tuple(row.batch_id for row in rows))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, part: slice) -> BatchPlan:
        return BatchPlan(self.ids[part])

    @property
    def last(self) -> str:
        if not self.ids:
            raise ValueError("the plan declares no batches")
        return self.ids[-1]

    @property
    def declares(self) -> str:
        """A SQL predicate that checks whether ``batch_id`` is in this plan."""
        return is_one_of("batch_id", self.ids)

    def number(self, df: DataFrame) -> DataFrame:
        """Set ``batch_ord`` to the 1-based ordinal of each row's batch, or 0 if undeclared."""
        other_columns = [f"`{name}`" for name in df.columns if name != "batch_ord"]
        ordinals_df = self.frame(df.sparkSession).hint("broadcast")
        joined_df = project(df, *other_columns).join(ordinals_df, "batch_id", "left")
        return project(joined_df, *other_columns, batch_ord="coalesce(batch_ord, 0)")

    def for_each(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per batch, adding ``batch_id`` and ``batch_ord``."""
        explode_sql = (
            f"posexplode({string_array_literal(self.ids)}) AS (_place, batch_id)"
        )
        return project(
            project(df, "*", explode_sql), "* EXCEPT (_place)", batch_ord="_place + 1"
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the plan as a DataFrame with ``batch_id`` and ``batch_ord`` columns."""
        ids = pa.array(self.ids, pa.string())
        ordinals = pa.array(range(1, len(self) + 1), pa.int32())
        return spark.createDataFrame(pa.table({"batch_id": ids, "batch_ord": ordinals}))

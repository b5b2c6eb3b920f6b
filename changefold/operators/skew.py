"""Mitigate data skew by salting hot keys.

One product, event id or run can hold a third of a table. Aggregations handle that through partial
aggregation before the shuffle, but joins and windows send all of a key's rows to one task. Each
hot key therefore gets a number of salt buckets proportional to its share of the rows, and the salt
(the ``LANE`` column) becomes part of the shuffle key. Other keys get salt 0 and are not replicated.

Hot keys are detected from a fixed-size sample. The sample only affects partitioning: every row is
processed, and results do not depend on which keys are detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.frames import aggregate, project
from changefold.functions.versions import struct_of

LANE = "_lane"

# At most one row in this many is sampled, so a key with under a few thousand rows is never salted.
SAMPLE_STRIDE = 256
SAMPLES_PER_LANE = 16
# Extra salt buckets shared by all hot keys: a few per shuffle partition, within these limits. The
# upper limit bounds the data collected and broadcast, regardless of table size.
LANES_PER_PARTITION = 4
MIN_LANES = 64
MAX_LANES = 65_536


def _sample(
    rows: DataFrame, columns: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Take a bounded uniform sample by hashing rows to slots and keeping one row per slot."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slots = SAMPLES_PER_LANE * min(
        max(LANES_PER_PARTITION * num_partitions, MIN_LANES), MAX_LANES
    )
    hash_sql = f"shiftrightunsigned(xxhash64({', '.join(identity) or 'rand(0)'}), 2)"
    candidates_df = project(rows, *columns, _draw=hash_sql).filter(
        f"_draw < {2**62 // SAMPLE_STRIDE}"
    )
    slotted_df = project(candidates_df, "*", _slot=f"_draw % {num_slots}")
    sample_df = aggregate(
        slotted_df, ["_slot"], _row=f"min_by(struct({', '.join(columns)}), _draw)"
    )
    return sample_df.select("_row.*")


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task. Falsy if there are none."""

    keys: list[str]
    identity: list[str]
    order: list[str]
    table: DataFrame | None
    most_lanes: int

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        identity: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> HotKeys:
        """Detect hot values of ``keys`` by sampling ``rows``. Triggers a Spark job.

        Args:
            identity: Columns that uniquely identify a row, if any. Rows are then sampled by their
                hash, which Spark evaluates at the scan, before any deduplication on them.
            order: Columns that ``cut`` uses to range-partition each hot key into salt buckets.
        """
        sample_df = _sample(rows, [*keys, *order], identity)
        agg_exprs = {"_lanes": f"int(count(*) DIV {SAMPLES_PER_LANE}) + 1"}
        if order:
            sorted_samples = f"sort_array(collect_list({struct_of(order)}))"
            is_boundary = f"(value, place) -> place % {SAMPLES_PER_LANE} = {SAMPLES_PER_LANE // 2}"
            agg_exprs["_cuts"] = f"filter({sorted_samples}, {is_boundary})"
        hot_df = aggregate(sample_df, keys, **agg_exprs).filter("_lanes > 1")
        # Count the bucket after the last boundary, so that replicated rows reach it too.
        arrow_table = (
            hot_df.withColumn("_lanes", F.size("_cuts") + 1) if order else hot_df
        ).toArrow()
        broadcast_df = (
            F.broadcast(rows.sparkSession.createDataFrame(arrow_table))
            if len(arrow_table)
            else None
        )
        max_buckets = max(arrow_table["_lanes"].to_pylist(), default=1)
        return cls(list(keys), list(identity), list(order), broadcast_df, max_buckets)

    def __bool__(self) -> bool:
        return self.table is not None

    def _look_up(self, rows: DataFrame, column: str) -> DataFrame:
        return rows.join(self.table.select(*self.keys, column), self.keys, "left")

    def only(self, rows: DataFrame) -> DataFrame:
        """Return only the rows that have a hot key."""
        return (
            rows.join(self.table, self.keys, "left_semi")
            if self
            else rows.filter("false")
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hash.

        The salt depends on the row's identity columns, or else on its values and input partition.
        Neither depends on row order, so a retried task assigns the same salts.
        """
        if not self:
            return project(rows, "*", _lane="0")
        hash_sql = f"bigint(hash({', '.join(self.identity or rows.columns)}))"
        if not self.identity:
            hash_sql += " + spark_partition_id()"
        salt_sql = f"IF(_lanes IS NULL, 0, int(pmod({hash_sql}, _lanes)))"
        return project(
            self._look_up(rows, "_lanes"), "* EXCEPT (_lanes)", _lane=salt_sql
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets. Intended for a few rows per key."""
        if not self:
            return project(rows, "*", _lane="0")
        all_salts_sql = "explode(sequence(0, coalesce(_lanes, 1) - 1))"
        return project(
            self._look_up(rows, "_lanes"), "* EXCEPT (_lanes)", _lane=all_salts_sql
        )

    def cut(self, rows: DataFrame) -> DataFrame:
        """Range-partition each key's rows into salt buckets by ``order``."""
        rows = project(rows, "*", _lane="0")
        if not self:
            return rows
        rows = self._look_up(rows, "_cuts")
        # Binary search for the number of range boundaries at or before the row, one bit per step.
        for bit in reversed(range(self.most_lanes.bit_length())):
            boundary_reached = (
                f"get(_cuts, _lane + {2**bit - 1}) <= {struct_of(self.order)}"
            )
            rows = rows.withColumn(
                LANE, F.expr(f"IF({boundary_reached}, _lane + {2**bit}, _lane)")
            )
        return rows.drop("_cuts")

    def pass_on(self, rows: DataFrame, group: Sequence[str]) -> DataFrame:
        """Forward-fill each row into later buckets, through that of the next row in its ``group``.

        Buckets come from ``cut``. A group is all or part of a hot key, with at most one row
        per bucket.
        """
        next_salt = (
            f"lead({LANE}) OVER (PARTITION BY {', '.join(group)} ORDER BY {LANE})"
        )
        last_salt = f"coalesce({next_salt}, _lanes - 1)"
        ranges_df = project(self._look_up(rows, "_lanes"), "*", _last=last_salt)
        return project(
            ranges_df.filter(f"{LANE} < _last"),
            f"* EXCEPT ({LANE}, _lanes, _last)",
            _lane=f"explode(sequence({LANE} + 1, _last))",
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left, left semi or left anti join to a lookup with unique keys."""
        if not self:
            return rows.join(lookup_df, self.keys, how)
        return (
            self.scatter(rows)
            .join(self.replicate(lookup_df), [*self.keys, LANE], how)
            .drop(LANE)
        )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup of any size with unique join keys, salting any hot keys."""
    return HotKeys.find(rows, keys).join(rows, lookup_df, how)

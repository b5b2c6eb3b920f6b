"""A single catalog's CDC feed: raw inputs, deduplicated events and final state."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import project
from changefold.operators.dedup import deduplicate_deliveries
from changefold.operators.intake import (
    seed_state,
    select_valid_baseline,
    valid_deliveries,
)
from changefold.operators.merge import merge_state
from changefold.sources.tables import read_table
from changefold.sources.workspace import keep
from changefold.spec import CATALOG, BatchPlan


@dataclass(frozen=True)
class Feed:
    """A raw baseline and change log, with all fields as strings, and their batch order.

    Derived tables exclude invalid rows and are evaluated lazily.
    """

    baseline: DataFrame
    log: DataFrame
    plan: BatchPlan
    contract_id: str = "catalog-feed"

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Feed:
        """Read a feed from ``base_catalog``, ``cdc_events`` and ``batch_plan`` in ``data_dir``."""
        return cls(
            baseline=read_table(spark, data_dir, "base_catalog"),
            log=read_table(spark, data_dir, "cdc_events"),
            plan=BatchPlan.from_table(read_table(spark, data_dir, "batch_plan")),
        )

    @property
    def spark(self) -> SparkSession:
        return self.log.sparkSession

    @cached_property
    def seed(self) -> DataFrame:
        """The initial state, built from the baseline."""
        return seed_state(select_valid_baseline(self.baseline))

    @cached_property
    def deliveries(self) -> DataFrame:
        """The typed change log, including redeliveries."""
        return valid_deliveries(self.log, self.plan)

    @cached_property
    def events(self) -> DataFrame:
        """Events deduplicated to their first delivery, with ``batch_ord``."""
        return self.plan.number(deduplicate_deliveries(self.deliveries))

    def kept_events(self, *columns: str) -> DataFrame:
        """Materialize the key, position and ``columns`` of each event for repeated reads.

        This ensures the log is validated and deduplicated only once.
        """
        return keep(project(self.events, *CATALOG.key, *CATALOG.position, *columns))

    @cached_property
    def state(self) -> DataFrame:
        """The final state after applying all batches."""
        return merge_state(self.seed, deduplicate_deliveries(self.deliveries))

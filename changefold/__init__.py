"""Change data capture on Spark: merge late and duplicate events into an audited current state."""

from changefold.spec import CATALOG, BatchPlan, Tables, TableSpec

__all__ = ["CATALOG", "BatchPlan", "TableSpec", "Tables"]

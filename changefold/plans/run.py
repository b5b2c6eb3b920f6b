"""Full run over valid inputs: replay all batches, check idempotency, and write the reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.functions.text import null_if_empty, text_literal
from changefold.operators.dedup import build_load_receipt, deduplicate_with_counts
from changefold.operators.diff import measure_drift
from changefold.operators.merge import live_rows
from changefold.operators.receipts import count_decisions, count_state
from changefold.operators.replay import Batch, apply_batch, replay, select_batch
from changefold.plans.feed import Feed
from changefold.session import run_concurrently
from changefold.sources.filesystem import FileSystem
from changefold.sources.reports import write_json, write_report
from changefold.sources.workspace import Workspace
from changefold.spec import CATALOG, DECISION_COUNTS, STATE_COUNTS, Tables, TableSpec

# Output names. Each report is written as a directory of part files.
STATE_REPORT = "catalog_state.csv"
ACTIVE_REPORT = "active_catalog.csv"
LEDGER_REPORT = "decision_ledger.csv"
RECEIPTS_REPORT = "batch_receipts.csv"
LOAD_REPORT = "raw_load_receipt.csv"
SUMMARY_REPORT = "cdc_summary.json"
GUIDE = "README.md"
_GUIDE_TEXT = f"""# Catalog delivery

Each report is a folder of part files, to be read in the order of their numbers. CSV parts are UTF-8
and each has the header. An empty field is a missing value.

| Report | One record per | What it is for |
| --- | --- | --- |
| `{ACTIVE_REPORT}` | live product | Load it to serve the catalog. |
| `{STATE_REPORT}` | product ever seen | Adds the tombstones, which block older changes. |
| `{LEDGER_REPORT}` | event | Says if it applied, was stale or was superseded, and why. |
| `{RECEIPTS_REPORT}` | batch | Counts its decisions, and the catalog after it. |
| `{LOAD_REPORT}` | delivery | Counts rows and events, and lists the ids that came again. |
| `{SUMMARY_REPORT}` | delivery | Gives the totals, and says that a retry changed nothing. |

The `last_` columns are the log position of a product's newest change, and the `decided_against_`
columns its position before the event's batch. Where many catalogs were delivered at once, each
record starts with the `handover_id` of its own.

These reports are current while `notes.delivery`, in the highest-numbered file of the output
folder's `_commits`, names this folder.
"""


class DriftError(RuntimeError):
    """Raised when reapplying the last batch changes a table."""


def replay_feed(feed: Feed, workspace: Workspace) -> tuple[DataFrame, Tables]:
    """Replay a feed and return its events and final tables, materialized in the workspace."""
    seed, events = workspace.keep_all(feed.seed, feed.events)
    return events, replay(
        seed, events, feed.plan.frame(feed.spark), keep_all=workspace.keep_all
    )


def measure_reapply_drift(
    tables: Tables,
    events: DataFrame,
    batch: Batch,
    workspace: Workspace,
    spec: TableSpec = CATALOG,
) -> DataFrame:
    """Reapply a batch and compare all three tables before and after. See ``measure_drift``."""
    reapplied = apply_batch(
        tables, select_batch(events, batch, spec), batch, spec, workspace.keep
    )
    return measure_drift(tables, reapplied.tables, spec.scope, is_rare=True)


def require_no_drift(drift: DataFrame) -> None:
    """Raise ``DriftError`` if the result of ``measure_reapply_drift`` shows any changed rows."""
    if drift_row := drift.filter("drift_rows > 0").first():
        raise DriftError(
            f"repeating the last batch changed a table: {drift_row.asDict()}"
        )


@dataclass(frozen=True)
class Run:
    """Per-scope results of a run, valid only for the lifetime of their workspace."""

    spec: TableSpec
    base_rows: DataFrame
    events: DataFrame
    tables: Tables
    load_receipt: DataFrame
    drift: DataFrame

    @classmethod
    def execute(
        cls,
        seed: DataFrame,
        deliveries: DataFrame,
        batches: DataFrame,
        last_batch: Batch,
        workspace: Workspace,
        spec: TableSpec = CATALOG,
    ) -> Run:
        """Deduplicate ``deliveries``, replay ``batches`` on ``seed``, and reapply the last one."""
        seed, events = workspace.keep_all(
            seed, deduplicate_with_counts(deliveries, spec)
        )
        return cls.of_events(seed, events, events, batches, last_batch, workspace, spec)

    @classmethod
    def of_events(
        cls,
        seed: DataFrame,
        events: DataFrame,
        counts: DataFrame,
        batches: DataFrame,
        last_batch: Batch,
        workspace: Workspace,
        spec: TableSpec = CATALOG,
    ) -> Run:
        """Execute a run from a materialized seed, deduplicated events and delivery ``counts``."""
        tables, load_receipt = run_concurrently(
            seed.sparkSession,
            lambda: replay(seed, events, batches, spec, workspace.keep_all),
            lambda: workspace.keep(build_load_receipt(counts, spec)),
        )
        drift = workspace.keep(
            measure_reapply_drift(tables, events, last_batch, workspace, spec)
        )
        base_rows = aggregate(seed, spec.scope, base_rows="count(*)")
        return cls(spec, base_rows, events, tables, load_receipt, drift)

    @classmethod
    def of_feed(cls, feed: Feed, workspace: Workspace) -> Run:
        """Execute a run on the valid rows of a single catalog's feed."""
        plan = feed.plan
        deliveries = plan.number(feed.deliveries)
        return cls.execute(
            feed.seed, deliveries, plan.frame(feed.spark), plan.last, workspace
        )

    def summary(self, contracts: DataFrame | str) -> DataFrame:
        """Return one summary row per scope.

        ``contracts`` is a single contract ID or a DataFrame with each scope's ``contract_id``.
        """
        spark = self.events.sparkSession
        scope = self.spec.scope
        if isinstance(contracts, str):
            contracts = project(
                spark.range(0, 1, 1, 1), contract_id=text_literal(contracts)
            )
        metrics = union(
            contracts,
            self.base_rows,
            self.load_receipt,
            count_decisions(self.tables.ledger, self.spec),
            count_state(self.tables.state, self.spec),
            aggregate(self.drift, scope, repeat_zero_drift="sum(drift_rows) = 0"),
        )
        agg_exprs = {
            name: f"max({name})" for name in metrics.columns if name not in scope
        }
        decisions = ", ".join(
            f"{column} AS {alias}" for column, alias in DECISION_COUNTS.items()
        )
        return project(
            aggregate(metrics, scope, **agg_exprs),
            *scope,
            "contract_id",
            f"'Apache Spark {spark.version}' AS engine",
            "base_rows",
            "source_rows",
            "inserted_unique_events AS unique_events",
            "duplicate_event_ids",
            "duplicate_identity",
            f"struct({decisions}) AS decisions",
            *STATE_COUNTS,
            "repeat_zero_drift",
        )

    def write_reports(self, folder: str, contracts: DataFrame | str) -> None:
        """Write the five CSV reports, the JSON summary and a README to ``folder``."""
        spec, (state, ledger, receipts) = self.spec, self.tables
        reports = [
            (STATE_REPORT, state, spec.row_key),
            (ACTIVE_REPORT, live_rows(state), spec.row_key),
            (LEDGER_REPORT, ledger, [*spec.batch_key, spec.event_id]),
            (RECEIPTS_REPORT, receipts, spec.batch_key),
        ]
        run_concurrently(
            state.sparkSession,
            *(
                partial(write_report, df, f"{folder}/{name}", order)
                for name, df, order in reports
            ),
            partial(write_load_receipt, self.load_receipt, folder, spec),
            lambda: write_json(self.summary(contracts), f"{folder}/{SUMMARY_REPORT}"),
        )
        FileSystem(state.sparkSession, folder).create_text(
            f"{folder}/{GUIDE}", _GUIDE_TEXT
        )


def write_load_receipt(
    receipt: DataFrame, folder: str, spec: TableSpec = CATALOG
) -> DataFrame:
    """Write the result of ``build_load_receipt`` and return it as read back from storage."""
    other_columns = "* EXCEPT (duplicate_identity)"
    report = project(
        receipt, other_columns, duplicate_identity=null_if_empty("duplicate_identity")
    )
    written = write_report(report, f"{folder}/{LOAD_REPORT}", spec.scope)
    return project(
        written, other_columns, duplicate_identity="coalesce(duplicate_identity, '')"
    )

"""Reconcile, reapply, resume and rebuild stored runs in bulk, treating each run independently."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import aggregate, project, union
from changefold.functions.versions import struct_of
from changefold.operators.constraints import state_rules
from changefold.operators.diff import measure_drift
from changefold.operators.intake import seed_state
from changefold.operators.replay import apply_batch, replay, select_batch
from changefold.operators.rules import violates_any
from changefold.operators.skew import HotKeys
from changefold.session import run_concurrently
from changefold.sources.store import Draft, Store
from changefold.sources.tables import read_table
from changefold.sources.workspace import Workspace
from changefold.spec import CATALOG, RECEIPT_COUNTS, BatchPlan, Tables, TableSpec

RUNS = CATALOG.within("run_id")
RUN_BATCHES = BatchPlan(("B1", "B2", "B3"))


def _write_tables(draft: Draft, tables: Tables) -> Tables:
    writes = (partial(draft.replace, name, df) for name, df in tables._asdict().items())
    return Tables(*run_concurrently(draft.spark, *writes))


@dataclass(frozen=True)
class StoredRuns:
    """Persisted inputs and outputs of multiple runs, keyed by ``spec.scope``.

    ``seed`` and ``events`` are each run's validated inputs. A run's ``tables`` may cover only some
    batches of the ``plan``, and may have been corrupted since they were written.
    """

    seed: DataFrame
    events: DataFrame
    tables: Tables
    plan: BatchPlan = RUN_BATCHES
    spec: TableSpec = RUNS

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StoredRuns:
        """Read the runs from the five ``stored_`` tables in ``data_dir``."""
        baseline, events, *tables = (
            read_table(spark, data_dir, f"stored_{name}")
            for name in ("base", "events", "state", "ledger", "receipts")
        )
        return cls(seed_state(baseline, RUNS), events, Tables(*tables))

    def _runs_in(self, *dfs: DataFrame) -> DataFrame:
        return union(*(project(df, *self.spec.scope) for df in dfs))

    def _large_runs(self, *dfs: DataFrame) -> HotKeys:
        return HotKeys.find(self._runs_in(*dfs), self.spec.scope)

    def _progress(self, *dfs: DataFrame, **agg_exprs: str) -> DataFrame:
        """Compute each run's ``batches_done`` and evaluate ``agg_exprs`` over ``dfs`` per run.

        ``batches_done`` is the batch ordinal of the run's last receipt, or 0 if it has none.
        """
        ordinals = project(
            self.plan.number(self.tables.receipts), *self.spec.scope, "batch_ord"
        )
        last_ordinal = "coalesce(max(batch_ord), 0)"
        combined = union(ordinals, *dfs)
        return aggregate(
            combined, self.spec.scope, batches_done=last_ordinal, **agg_exprs
        )

    def _unusable(
        self, df: DataFrame, keys: list[str], is_invalid: str = "false"
    ) -> DataFrame:
        """Flag keys that cannot be merge targets: duplicates, or those matching ``is_invalid``."""
        per_key = aggregate(df, keys, unusable=f"count(*) > 1 OR bool_or({is_invalid})")
        return project(per_key, *self.spec.scope, "unusable")

    def _unusable_state(self) -> DataFrame:
        rules = state_rules(self.spec)
        is_incomplete = violates_any(
            {name: rules[name] for name in ("FLAG", "POSITION")}
        )
        return self._unusable(self.tables.state, self.spec.row_key, is_incomplete)

    def reconcile(self, workspace: Workspace) -> DataFrame:
        """Replay each run's completed batches and count rows that differ from its stored tables.

        The ``verdict`` is DAMAGED for any difference, else STOPPED if batches remain, else OK.
        """
        plan, spec = self.plan, self.spec
        runs = workspace.keep(
            self._progress(self._runs_in(self.seed, self.events, *self.tables))
        )
        events = self._large_runs(self.events).join(plan.number(self.events), runs)
        is_done = "batch_ord BETWEEN 1 AND batches_done"
        expected = replay(
            self.seed,
            workspace.keep(events.filter(is_done)),
            plan.for_each(runs).filter(is_done),
            spec,
        )
        diff_columns = {
            "state_diff": "state",
            "ledger_diff": "ledger",
            "receipt_diff": "receipts",
        }
        per_run = aggregate(
            union(runs, measure_drift(expected, self.tables, spec.scope)),
            spec.scope,
            batches_done="max(batches_done)",
            **{
                column: f"sum(IF(table_name = '{table}', drift_rows, 0))"
                for column, table in diff_columns.items()
            },
        )
        verdict = f"""CASE
            WHEN {" + ".join(diff_columns)} > 0 THEN 'DAMAGED'
            WHEN batches_done < {len(plan)} THEN 'STOPPED'
            ELSE 'OK'
        END"""
        return project(per_run, "*", verdict=verdict)

    def repeat_last_batch(self, workspace: Workspace) -> DataFrame:
        """Report what reapplying the last batch would change in each completed run (dry run).

        Skips runs with a duplicate key in any table, or a state row missing its flag or position.
        """
        spec, last_batch = self.spec, self.plan.ids[-1]
        progress = self._progress(
            self._unusable_state(),
            self._unusable(self.tables.ledger, spec.event_key),
            self._unusable(self.tables.receipts, spec.batch_key),
            usable="NOT bool_or(unusable)",
        )
        completed_runs = progress.filter(f"usable AND batches_done = {len(self.plan)}")
        runs = workspace.keep(project(completed_runs, *spec.scope))
        hot_keys = self._large_runs(self.events, *self.tables)
        events, *tables = workspace.keep_all(
            *(
                hot_keys.join(df, runs, "left_semi")
                for df in (self.events, *self.tables)
            )
        )
        before = Tables(*tables)
        reapplied = apply_batch(before, events, last_batch, spec, workspace.keep)
        receipts = union(select_batch(before.receipts, last_batch), reapplied.receipt)
        changes = union(
            project(reapplied.added_decisions, *spec.scope, added="true"),
            project(reapplied.changed_rows, *spec.scope, changed="true"),
            project(receipts, *spec.scope, counts=struct_of(RECEIPT_COUNTS)),
        )
        per_run = aggregate(
            changes,
            spec.scope,
            ledger_added="count(added)",
            state_changed="count(changed)",
            receipt_changed="min(counts) <> max(counts)",
        )
        is_unchanged = "ledger_added = 0 AND state_changed = 0 AND NOT receipt_changed"
        return project(per_run, "*", zero_drift=is_unchanged)

    def resume(self, store: Store) -> Tables:
        """Resume incomplete runs from their stored state and commit the results to ``store``.

        Completed batches are not reprocessed, and existing decisions are preserved. Skips runs
        whose state has a duplicate key or a row missing its flag or position. Returns the
        committed tables.
        """
        plan, spec = self.plan, self.spec
        progress = self._progress(
            self._unusable_state(), usable="NOT bool_or(unusable)"
        )
        with Workspace(store.spark) as workspace, store.draft() as draft:
            runs = workspace.keep(
                progress.filter(f"usable AND batches_done < {len(plan)}")
            )
            hot_keys = self._large_runs(self.events, *self.tables)
            state, ledger, receipts = (
                hot_keys.join(df, runs, "left_semi") for df in self.tables
            )
            is_pending = "batch_ord > batches_done"
            events = hot_keys.join(plan.number(self.events), runs).filter(is_pending)
            batches = plan.for_each(runs).filter(is_pending)
            replayed = replay(*workspace.keep_all(state, events), batches, spec)
            ledger_keys = project(ledger, *spec.event_key).distinct()
            final_tables = Tables(
                state=replayed.state,
                ledger=union(
                    ledger,
                    replayed.ledger.join(ledger_keys, spec.event_key, "left_anti"),
                ),
                receipts=union(receipts, replayed.receipts),
            )
            return _write_tables(draft, final_tables)

    def rebuild(self, runs: DataFrame, store: Store) -> Tables:
        """Replay all batches of ``runs`` from their inputs and commit the results to ``store``.

        Their stored output tables are ignored, so this also repairs runs that cannot be resumed.
        """
        plan = self.plan
        with Workspace(store.spark) as workspace, store.draft() as draft:
            runs = workspace.keep(self._runs_in(runs))
            hot_keys = self._large_runs(self.seed, self.events)
            seed, events = workspace.keep_all(
                hot_keys.join(self.seed, runs, "left_semi"),
                hot_keys.join(
                    plan.number(self.events.filter(plan.declares)), runs, "left_semi"
                ),
            )
            rebuilt = replay(
                seed, events, plan.for_each(runs), self.spec, workspace.keep_all
            )
            return _write_tables(draft, rebuilt)

"""Multi-run store that commits or rejects each run atomically based on constraint checks."""

from functools import partial

from pyspark.sql import DataFrame

from changefold.frames import project, union
from changefold.operators.constraints import run_violations
from changefold.operators.skew import HotKeys
from changefold.session import run_concurrently
from changefold.sources.store import Store
from changefold.sources.workspace import Workspace
from changefold.spec import BatchPlan, Tables, TableSpec

RUN_TABLES = ("events", *Tables._fields)


def commit_runs(
    store: Store, events: DataFrame, tables: Tables, plan: BatchPlan, spec: TableSpec
) -> DataFrame:
    """Append the valid runs, keyed by ``spec.scope``, to the store's tables in one commit.

    Returns the rejected runs' violations in the ``run_violations`` format, and appends them to the
    ``refusals`` table. A run already in the store is also rejected, as it would duplicate keys.
    """
    scope = spec.scope
    inputs = dict(zip(RUN_TABLES, (events, *tables), strict=True))
    run_keys = union(*(project(df, *scope) for df in inputs.values()))
    with Workspace(store.spark) as workspace, store.draft() as draft:
        runs = workspace.keep(run_keys.distinct())
        violations = run_violations(events, tables, spec, plan)
        if "runs" in draft.base.tables:
            existing = draft.base.lookup("runs", runs, scope)
            dup_exprs = {
                "row_key": "''",
                "broken": "array('DUPLICATE_KEY')",
                "bad_rows": "1L",
            }
            violations = union(
                violations, project(existing, "*", table_name="'runs'", **dup_exprs)
            )
        rejections = draft.append("refusals", violations)
        rejected_runs = workspace.keep(project(rejections, *scope).distinct())
        hot_keys = HotKeys.find(run_keys, scope)
        run_concurrently(
            store.spark,
            lambda: draft.append("runs", runs.subtract(rejected_runs), bucket_by=scope),
            *(
                partial(
                    draft.append, name, hot_keys.join(df, rejected_runs, "left_anti")
                )
                for name, df in inputs.items()
            ),
        )
    return rejections

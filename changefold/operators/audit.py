"""Reconcile stored results against the baseline and events they were built from.

The baseline and events are assumed valid. State, ledger and receipts may have missing, orphaned or
modified rows, and any number of duplicates of a row. Every check returns only the mismatches.
"""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, sum_expressions, union
from changefold.functions.versions import position_of, struct_of
from changefold.operators.constraints import ledger_rules
from changefold.operators.decide import decide_events, decide_winners, rank_in_batch
from changefold.operators.merge import merge_state
from changefold.operators.receipts import (
    LEDGER_COUNTS,
    count_state,
    build_running_receipts,
)
from changefold.operators.replay import select_applied_events
from changefold.operators.skew import HotKeys, lookup_join
from changefold.spec import (
    APPLY,
    RECEIPT_COUNTS,
    STALE,
    STATE_COUNTS,
    SUPERSEDED,
    BatchPlan,
    Tables,
    TableSpec,
)


def _with_receipt_flag(
    events: DataFrame, receipts: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add ``receipted``: true if the event's batch has a receipt, otherwise null."""
    receipted_batches = project(receipts, *spec.batch_key, receipted="true").distinct()
    hot_keys = HotKeys.find(events, spec.batch_key, identity=spec.event_key)
    return hot_keys.join(events, receipted_batches, "left")


def find_ledger_mismatches(
    events: DataFrame, tables: Tables, spec: TableSpec
) -> DataFrame:
    """Return event ids where the ledger and events disagree, with their ``ledger_rows`` count.

    ``problem`` is ORPHAN for a decision without an event, UNDECIDED for an event in a receipted
    batch without a decision, and MISLABELLED for a decision with the wrong batch or key.
    """
    label_expr = struct_of(["batch_id", *spec.key])
    flagged_events = _with_receipt_flag(events, tables.receipts, spec)
    ledger_summary = aggregate(
        tables.ledger,
        spec.event_key,
        copies="count(*)",
        low=f"min({label_expr})",
        high=f"max({label_expr})",
    )
    joined = project(
        flagged_events, *spec.event_key, "receipted", label=label_expr
    ).join(ledger_summary, spec.event_key, "full")
    return project(
        joined,
        *spec.event_key,
        problem="""CASE
            WHEN label IS NULL THEN 'ORPHAN'
            WHEN copies IS NULL AND receipted THEN 'UNDECIDED'
            WHEN low <> label OR high <> label THEN 'MISLABELLED'
        END""",
        ledger_rows="coalesce(copies, 0)",
    ).filter("problem IS NOT NULL")


def find_winner_mismatches(
    events: DataFrame, tables: Tables, spec: TableSpec
) -> DataFrame:
    """Return each key and receipted batch whose ledger winner is wrong, missing or duplicated."""
    group_keys = [*spec.batch_key, *spec.key]
    ranked = project(
        rank_in_batch(events, spec),
        spec.event_id,
        *group_keys,
        expected_winner="winner_event_id",
    )
    recorded = project(
        tables.ledger,
        *spec.event_key,
        "winner_event_id",
        won=f"decision IN ('{APPLY}', '{STALE}')",
    )
    has_wrong_winner = f"""winner_event_id IS DISTINCT FROM expected_winner
        OR (won AND {spec.event_id} <> expected_winner)"""
    # Union in the events so that groups with no ledger rows are also reported.
    event_positions = project(
        events, *group_keys, position=f"struct({', '.join(spec.position)})"
    )
    groups = aggregate(
        union(lookup_join(recorded, ranked, spec.event_key), event_positions),
        group_keys,
        winner=f"max(position).{spec.event_id}",
        recorded_winners="count_if(won)",
        wrong_rows=f"count_if({has_wrong_winner})",
    )
    mismatches = groups.filter("recorded_winners <> 1 OR wrong_rows > 0")
    receipted_batches = project(tables.receipts, *spec.batch_key).distinct()
    receipted_mismatches = HotKeys.find(events, spec.batch_key).join(
        mismatches, receipted_batches, "left_semi"
    )
    return receipted_mismatches.withColumnRenamed("winner", "expected_winner")


def find_decision_mismatches(
    events: DataFrame, ledger: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return ledger rows whose decision is inconsistent with their recorded prior position."""
    ranked = project(
        rank_in_batch(events, spec),
        *spec.event_key,
        position=struct_of(spec.position),
        won=f"{spec.event_id} = winner_event_id",
    )
    recorded = project(
        ledger.filter(ledger_rules(spec)["HALF_POSITION"]),
        *spec.event_key,
        recorded_decision="decision",
        prior=f"IF({spec.prior_position[0]} IS NULL, NULL, {struct_of(spec.prior_position)})",
    )
    return project(
        lookup_join(recorded, ranked, spec.event_key),
        *spec.event_key,
        "recorded_decision",
        expected_decision=f"""CASE
            WHEN NOT won THEN '{SUPERSEDED}'
            WHEN prior IS NULL OR position > prior THEN '{APPLY}'
            ELSE '{STALE}'
        END""",
    ).filter("NOT (recorded_decision <=> expected_decision)")


def find_prior_position_mismatches(
    initial_state: DataFrame,
    events: DataFrame,
    ledger: DataFrame,
    plan: BatchPlan,
    spec: TableSpec,
) -> DataFrame:
    """Return ledger rows whose prior position differs from the recomputed ``expected_*`` values."""
    outcomes = decide_events(
        initial_state, plan.number(events.filter(plan.declares)), spec
    )
    joined = lookup_join(
        project(ledger, *spec.event_key, *spec.prior_position),
        project(outcomes, *spec.event_key, "prior"),
        spec.event_key,
    )
    return project(
        joined.filter(
            f"{struct_of(spec.prior_position)} <> {position_of('prior', spec)}"
        ),
        "* EXCEPT (prior)",
        *(
            f"prior.{name} AS expected_{name.removeprefix('last_')}"
            for name in spec.state_position
        ),
    )


def find_state_mismatches(
    initial_state: DataFrame, events: DataFrame, tables: Tables, spec: TableSpec
) -> DataFrame:
    """Return state keys that are MISSING, EXTRA or DIFFERENT, given the ledger's applied events."""
    row_struct = struct_of(spec.state_values)
    expected = project(
        merge_state(
            initial_state, select_applied_events(tables.ledger, events, spec), spec
        ),
        *spec.row_key,
        expected=row_struct,
        expected_event_id=spec.state_position[-1],
    )
    actual = aggregate(
        tables.state, spec.row_key, low=f"min({row_struct})", high=f"max({row_struct})"
    )
    return project(
        expected.join(actual, spec.row_key, "full"),
        *spec.row_key,
        problem="""CASE
            WHEN low IS NULL THEN 'MISSING'
            WHEN expected IS NULL THEN 'EXTRA'
            WHEN low <> expected OR high <> expected THEN 'DIFFERENT'
        END""",
        expected_event_id="expected_event_id",
    ).filter("problem IS NOT NULL")


def _recompute_receipt_counts(
    initial_state: DataFrame,
    events: DataFrame,
    tables: Tables,
    plan: BatchPlan,
    spec: TableSpec,
) -> DataFrame:
    """Recompute counts and ``receipted`` for each declared batch with decisions or a receipt."""
    recorded_batches = union(
        aggregate(tables.ledger.filter(plan.declares), spec.batch_key, **LEDGER_COUNTS),
        project(
            tables.receipts.filter(plan.declares), *spec.batch_key, receipted="true"
        ).distinct(),
    )
    applied_events = plan.number(
        select_applied_events(tables.ledger, events.filter(plan.declares), spec)
    )
    outcomes = decide_winners(initial_state, applied_events, spec.without_payload())
    running_receipts = build_running_receipts(
        plan.number(recorded_batches), count_state(initial_state, spec), outcomes, spec
    )
    return aggregate(
        union(
            recorded_batches, project(running_receipts, *spec.batch_key, *STATE_COUNTS)
        ),
        spec.batch_key,
        receipted="count(receipted) > 0",
        **sum_expressions(*RECEIPT_COUNTS),
    )


def find_receipt_count_mismatches(
    initial_state: DataFrame,
    events: DataFrame,
    tables: Tables,
    plan: BatchPlan,
    spec: TableSpec,
) -> DataFrame:
    """Return receipt counts that differ from ``recounted``. A missing receipt has null counts."""
    counts_struct = f"struct({', '.join(RECEIPT_COUNTS)})"
    recomputed = _recompute_receipt_counts(initial_state, events, tables, plan, spec)
    expected = project(recomputed, *spec.batch_key, "receipted", recount=counts_struct)
    receipts = union(
        lookup_join(tables.receipts, expected, spec.batch_key),
        expected.filter("NOT receipted"),
    )
    stack_args = ", ".join(
        f"'{name}', {name}, recount.{name}" for name in RECEIPT_COUNTS
    )
    unpivot_expr = (
        f"stack({len(RECEIPT_COUNTS)}, {stack_args}) AS (measure, recorded, recounted)"
    )
    return project(receipts, *spec.batch_key, unpivot_expr).filter(
        "NOT (recorded <=> recounted)"
    )

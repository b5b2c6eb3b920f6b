"""Constraints on events, state, ledger and receipts, enforced on commit and checked by audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.functions.text import is_one_of, string_array_literal
from changefold.operators.rules import Rules, violation_bitmask
from changefold.spec import (
    CATALOG,
    DECISION_COUNTS,
    EVENT_COUNTS,
    OPS,
    RECEIPT_COUNTS,
    STATE_COUNTS,
    BatchPlan,
    Tables,
    TableSpec,
)


def _all_columns_satisfy(columns: Sequence[str], predicate: str) -> str:
    return f"({' AND '.join(f'{column} {predicate}' for column in columns) or 'true'})"


def state_rules(spec: TableSpec) -> Rules:
    """Require a delete flag and position, a full payload on live rows and none on tombstones."""
    return {
        "FLAG": "is_deleted IS NOT NULL",
        "POSITION": _all_columns_satisfy(spec.state_position, "IS NOT NULL"),
        "TOMBSTONE_PAYLOAD": f"IF(is_deleted, {_all_columns_satisfy(spec.payload, 'IS NULL')}, true)",
        "LIVE_PAYLOAD": f"IF(NOT is_deleted, {_all_columns_satisfy(spec.payload, 'IS NOT NULL')}, true)",
    }


CATALOG_STATE_RULES: Rules = {
    **state_rules(CATALOG),
    "NEGATIVE_PRICE": "price >= 0 IS NOT FALSE",
}


def ledger_rules(spec: TableSpec) -> Rules:
    """Require complete rows with a valid decision and a prior position that is all set or null."""
    prior_columns = spec.prior_position
    return {
        "REQUIRED": _all_columns_satisfy(
            ["batch_id", *spec.key, "decision", "winner_event_id"], "IS NOT NULL"
        ),
        "DECISION": f"decision IS NULL OR {is_one_of('decision', DECISION_COUNTS.values())}",
        "HALF_POSITION": f"{_all_columns_satisfy(prior_columns, 'IS NULL')} OR {_all_columns_satisfy(prior_columns, 'IS NOT NULL')}",
    }


def _sum_matches_total(total: str, *parts: str) -> str:
    """Check that ``parts`` sum to ``total``, unless any is null. Uses decimals to avoid overflow."""
    sum_expr = " + ".join(f"CAST({part} AS DECIMAL(20,0))" for part in parts)
    return f"({total} = {sum_expr}) IS NOT FALSE"


def receipt_rules(plan: BatchPlan) -> Rules:
    """Require a declared batch and non-null, non-negative counts that sum to their totals."""
    return {
        "BATCH": plan.declares,
        "COUNT_MISSING": _all_columns_satisfy(RECEIPT_COUNTS, "IS NOT NULL"),
        "NEGATIVE_COUNT": f"least(0, {', '.join(RECEIPT_COUNTS)}) = 0",
        "EVENT_SUM": _sum_matches_total(*EVENT_COUNTS),
        "STATE_SUM": _sum_matches_total(*STATE_COUNTS),
    }


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``copies``) and distinct (``versions``) row counts."""
    versions = aggregate(df, df.columns, copies="count(*)")
    return aggregate(versions, keys, copies="sum(copies)", versions="count(*)").filter(
        "copies > 1"
    )


def _is_catalog(spec: TableSpec) -> bool:
    """Return whether this is the catalog. Other tables have no value rules and may hold nulls."""
    return spec.within() == CATALOG


def _violations(
    table_name: str,
    df: DataFrame,
    key_columns: Sequence[str],
    rules: Rules,
    spec: TableSpec,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key that is duplicated, violates a rule or is not in ``reference_df``."""
    scoped_keys = [*spec.scope, *key_columns]
    flagged = project(df, *scoped_keys, bits=violation_bitmask(rules))
    is_orphan = "false"
    if reference_df is not None:
        flagged = union(flagged, project(reference_df, *scoped_keys))
        is_orphan = "count(*) = count(bits)"
    per_key = aggregate(
        flagged,
        scoped_keys,
        bits=f"int(count(bits) > 1) + 2 * int({is_orphan}) + 4 * bit_or(bits)",
        bad_rows=f"IF(count(bits) > 1 OR {is_orphan}, count(bits), count_if(bits > 0))",
    )
    rule_names = string_array_literal(["DUPLICATE_KEY", "UNKNOWN_EVENT", *rules])
    return project(
        per_key.filter("bad_rows > 0"),
        *spec.scope,
        table_name=f"'{table_name}'",
        row_key=f"concat_ws(';', {', '.join(f'string({column})' for column in key_columns)})",
        broken=f"filter({rule_names}, (name, place) -> bit_get(bits, place) = 1)",
        bad_rows="bad_rows",
    )


def event_violations(
    events: DataFrame, spec: TableSpec, plan: BatchPlan | None = None
) -> DataFrame:
    """Report typed events with duplicate ids, invalid fields or, given a plan, unknown batches."""
    rules = {
        "REQUIRED": _all_columns_satisfy(
            ["batch_id", *spec.key, *spec.position], "IS NOT NULL"
        )
    }
    if plan is not None:
        rules["BATCH"] = plan.declares
    if _is_catalog(spec):
        payload_null = _all_columns_satisfy(spec.payload, "IS NULL")
        payload_not_null = _all_columns_satisfy(spec.payload, "IS NOT NULL")
        rules |= {
            "OP": is_one_of("op", OPS),
            "EVENT_SEQ": "event_seq >= 0",
            "PAYLOAD": f"IF(op = 'D', {payload_null}, {payload_not_null})",
            "NEGATIVE_PRICE": CATALOG_STATE_RULES["NEGATIVE_PRICE"],
        }
    return _violations("events", events, [spec.event_id], rules, spec)


def state_violations(state: DataFrame, spec: TableSpec) -> DataFrame:
    """Report state rows with duplicate keys or invalid fields."""
    generic_rules = {
        name: rule for name, rule in state_rules(spec).items() if name != "LIVE_PAYLOAD"
    }
    rules = CATALOG_STATE_RULES if _is_catalog(spec) else generic_rules
    return _violations("state", state, spec.key, rules, spec)


def ledger_violations(
    ledger: DataFrame, spec: TableSpec, events: DataFrame | None = None
) -> DataFrame:
    """Report ledger rows with duplicate ids, invalid fields or, given events, no matching event."""
    return _violations(
        "ledger", ledger, [spec.event_id], ledger_rules(spec), spec, events
    )


def receipt_violations(receipts: DataFrame, spec: TableSpec) -> DataFrame:
    """Report receipts with duplicate batch ids or null counts."""
    rules = {"COUNT_MISSING": _all_columns_satisfy(RECEIPT_COUNTS, "IS NOT NULL")}
    return _violations("receipts", receipts, ["batch_id"], rules, spec)


def run_violations(
    events: DataFrame, tables: Tables, spec: TableSpec, plan: BatchPlan | None = None
) -> DataFrame:
    """Report all constraint violations in a run.

    Each row has the scope, ``table_name``, ``row_key``, ``broken`` constraints and ``bad_rows``.
    """
    return union(
        event_violations(events, spec, plan),
        state_violations(tables.state, spec),
        ledger_violations(tables.ledger, spec, events),
        receipt_violations(tables.receipts, spec),
    )

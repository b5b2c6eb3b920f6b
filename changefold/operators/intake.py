"""Validation and type casting for the catalog's text inputs: the baseline and the change log."""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.functions.text import (
    is_one_of,
    is_present,
    is_price,
    is_whole_number,
    null_if_empty,
    to_cents,
)
from changefold.operators.rules import Rules, violates_any, satisfies_all, violations
from changefold.operators.skew import lookup_join
from changefold.spec import CATALOG, OPS, BatchPlan, TableSpec

# Required columns for each input.
BASELINE_COLUMNS = ("product_id", "name", "price", "base_lsn")
EVENT_COLUMNS = (
    "event_id",
    "batch_id",
    "product_id",
    "op",
    "source_lsn",
    "event_seq",
    "name",
    "price",
)

# A baseline row's position is (base_lsn, 0, this prefix followed by its product id).
BASELINE_EVENT_PREFIX = "BASE-"

BASELINE_RULES: Rules = {
    "PRODUCT_ID": is_present("product_id"),
    "NAME": is_present("name"),
    "PRICE": is_price("price"),
    "BASE_LSN": is_whole_number("base_lsn", "BIGINT"),
}


def event_rules(is_declared: str) -> Rules:
    """Return the delivery validation rules. ``is_declared`` is SQL matching a declared batch."""
    has_name = is_present("name")
    has_price = is_present("price")
    return {
        "EVENT_ID": is_present("event_id"),
        "PRODUCT_ID": is_present("product_id"),
        "BATCH": f"{is_present('batch_id')} AND {is_declared}",
        "OP": is_one_of("op", OPS),
        "SOURCE_LSN": is_whole_number("source_lsn", "BIGINT"),
        "EVENT_SEQ": is_whole_number("event_seq", "INT"),
        "DELETE_PAYLOAD": f"IF(op = 'D', NOT {has_name} AND NOT {has_price}, true)",
        "UPSERT_PAYLOAD": f"IF(op IN ('I', 'U'), {has_name} AND {has_price}, true)",
        "PRICE": f"NOT {has_price} OR {is_price('price')}",
    }


def type_baseline(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast already validated baseline rows, passing ``extra_columns`` through."""
    casts = {"price": to_cents("price"), "base_lsn": "try_cast(base_lsn AS BIGINT)"}
    return project(rows, *extra_columns, "product_id", "name", **casts)


def select_valid_baseline(baseline: DataFrame) -> DataFrame:
    """Return the typed baseline rows that pass every rule and have a unique product id."""
    value_aggs = {
        column: f"any_value({column})" for column in ("name", "price", "base_lsn")
    }
    per_product = aggregate(baseline, ["product_id"], copies="count(*)", **value_aggs)
    return type_baseline(
        per_product.filter(f"copies = 1 AND {satisfies_all(BASELINE_RULES)}")
    )


def rejected_baseline(baseline: DataFrame) -> DataFrame:
    """Return the raw rows that ``select_valid_baseline`` rejects, including duplicates."""
    duplicate_keys = aggregate(baseline, ["product_id"], copies="count(*)").filter(
        "copies > 1"
    )
    well_formed = baseline.filter(satisfies_all(BASELINE_RULES))
    return union(
        baseline.filter(violates_any(BASELINE_RULES)),
        lookup_join(well_formed, duplicate_keys, ["product_id"], "left_semi"),
    )


def seed_state(baseline: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Build the initial state from typed baseline rows, as live rows at their export position."""
    return project(
        baseline,
        *spec.row_key,
        *spec.payload,
        is_deleted="false",
        last_lsn="base_lsn",
        last_seq="0",
        last_event_id=f"concat('{BASELINE_EVENT_PREFIX}', product_id)",
    )


def type_deliveries(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast already validated change-log rows, passing ``extra_columns`` through."""
    return project(
        rows,
        *extra_columns,
        "event_id",
        "batch_id",
        "product_id",
        "op",
        source_lsn="try_cast(source_lsn AS BIGINT)",
        event_seq="try_cast(event_seq AS INT)",
        name=null_if_empty("name"),
        price=f"IF(price = '', NULL, {to_cents('price')})",
        arrival_ord="arrival_ord",
    )


def valid_deliveries(log: DataFrame, plan: BatchPlan) -> DataFrame:
    """Return the typed change-log rows that pass every rule, including redeliveries."""
    return type_deliveries(log.filter(satisfies_all(event_rules(plan.declares))))


def rejected_deliveries(log: DataFrame, plan: BatchPlan) -> DataFrame:
    """Return the raw rows that ``valid_deliveries`` rejects."""
    return log.filter(violates_any(event_rules(plan.declares)))


def baseline_faults(baseline: DataFrame) -> DataFrame:
    """Count ``bad_rows`` per ``product_id`` and ``rule``. Missing ids are grouped under ``''``."""
    count_exprs = {
        name: f"count_if(({rule}) IS NOT TRUE)" for name, rule in BASELINE_RULES.items()
    }
    count_exprs["DUPLICATE_KEY"] = "IF(product_id <> '' AND count(*) > 1, count(*), 0)"
    normalised = project(
        baseline, "* EXCEPT (product_id)", product_id="coalesce(product_id, '')"
    )
    map_entries = ", ".join(f"'{name}', {expr}" for name, expr in count_exprs.items())
    per_product = aggregate(normalised, ["product_id"], counts=f"map({map_entries})")
    rule_counts = project(
        per_product, "product_id", "explode(counts) AS (rule, bad_rows)"
    )
    return rule_counts.filter("bad_rows > 0")


def delivery_violations(log: DataFrame, plan: BatchPlan) -> DataFrame:
    """Return ``arrival_ord``, ``rule`` and ``event_id`` for each rule that a delivery violates."""
    rule_violations = violations(
        log, event_rules(plan.declares), ["arrival_ord", "event_id"]
    )
    return project(
        rule_violations, "arrival_ord", "rule", event_id=null_if_empty("event_id")
    )


def undeclared_labels(log: DataFrame, plan: BatchPlan) -> DataFrame:
    """Summarise deliveries per batch id not in the plan. Missing ids are grouped under ``''``."""
    undeclared = log.filter(
        violates_any({"BATCH": event_rules(plan.declares)["BATCH"]})
    )
    return aggregate(
        project(
            undeclared, "arrival_ord", "event_id", batch_id="coalesce(batch_id, '')"
        ),
        ["batch_id"],
        deliveries="count(*)",
        event_ids=f"count(DISTINCT {null_if_empty('event_id')})",
        first_arrival="min(arrival_ord)",
        last_arrival="max(arrival_ord)",
    )


def never_valid_events(log: DataFrame, plan: BatchPlan) -> DataFrame:
    """Return the event ids that have no valid delivery, with details from their first delivery."""
    rejected = aggregate(
        rejected_deliveries(log, plan).filter(is_present("event_id")),
        ["event_id"],
        deliveries="count(*)",
        first_arrival="min(arrival_ord)",
        batch_id=f"min_by({null_if_empty('batch_id')}, arrival_ord)",
        product_id=f"min_by({null_if_empty('product_id')}, arrival_ord)",
    )
    # Compare rejected and total counts per id to avoid validating the log a second time.
    total_counts = aggregate(log, ["event_id"], _arrived="count(*)")
    return (
        rejected.join(total_counts, "event_id")
        .filter("deliveries >= _arrived")
        .drop("_arrived")
    )

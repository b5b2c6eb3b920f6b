"""Input validation for a delivery: any invalid row in either input fails the whole delivery."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, sum_expressions
from changefold.functions.text import is_present
from changefold.operators.intake import (
    BASELINE_RULES,
    event_rules,
    type_baseline,
    type_deliveries,
)
from changefold.operators.rules import Rules, violation_bitmask
from changefold.spec import BatchPlan


class InputCheck(NamedTuple):
    """Row counts and violated rules for one input."""

    table_name: str
    source_rows: int
    invalid_rows: int
    broken_rules: tuple[str, ...]


class DeliveryRefused(ValueError):
    """Raised when inputs violate their contract. ``checks`` is populated if rows were validated."""

    def __init__(self, reason: str, checks: Sequence[InputCheck] = ()):
        super().__init__(reason)
        self.checks = list(checks)


class ValidatedInput(NamedTuple):
    """All rows of an input, cast where possible, with a rule violation bitmask in ``bits``.

    If ``unique`` names a column, all rows that share a duplicate value in it are also invalid.
    """

    table_name: str
    rows: DataFrame
    rules: Rules
    unique: str | None = None

    def check(self) -> InputCheck:
        """Count total and invalid rows, and list the violated rules."""
        rule_names = list(self.rules)
        agg_exprs = {
            "size": "count(*)",
            "invalid": "count_if(bits > 0)",
            "bits": "bit_or(bits)",
        }
        if self.unique:
            is_duplicate = f"{is_present(self.unique)} AND count(*) > 1"
            agg_exprs["invalid"] = (
                f"IF({is_duplicate}, count(*), {agg_exprs['invalid']})"
            )
            agg_exprs["bits"] += f" | IF({is_duplicate}, {2 ** len(rule_names)}, 0)"
            rule_names.append("DUPLICATE_KEY")
        grouped_df = aggregate(
            self.rows, [self.unique] if self.unique else [], **agg_exprs
        )
        total_exprs = {
            **sum_expressions("size", "invalid"),
            "bits": "coalesce(bit_or(bits), 0)",
        }
        row_count, invalid_count, bitmask = aggregate(
            grouped_df, [], **total_exprs
        ).first()
        violated_rules = tuple(
            name for bit, name in enumerate(rule_names) if bitmask >> bit & 1
        )
        return InputCheck(self.table_name, row_count, invalid_count, violated_rules)


def validate_baseline(baseline_df: DataFrame, record_rules: Rules) -> ValidatedInput:
    """Validate a raw baseline against the baseline rules and any source-specific ``record_rules``."""
    rules = {**record_rules, **BASELINE_RULES}
    typed_df = type_baseline(
        project(baseline_df, "*", bits=violation_bitmask(rules)), "bits"
    )
    return ValidatedInput("base_catalog", typed_df, rules, unique="product_id")


def validate_log(
    log_df: DataFrame, plan: BatchPlan, record_rules: Rules
) -> ValidatedInput:
    """Validate a raw log, including redeliveries, against the event rules and ``record_rules``."""
    rules = {**record_rules, **event_rules(plan.declares)}
    typed_df = type_deliveries(
        project(log_df, "*", bits=violation_bitmask(rules)), "bits"
    )
    return ValidatedInput("cdc_events", typed_df, rules)


def require_valid_inputs(results: Sequence[InputCheck]) -> None:
    """Raise ``DeliveryRefused`` if an input is empty or has an invalid row."""
    errors = []
    for table, source_rows, invalid_rows, violated_rules in results:
        if "HEADERS" in violated_rules:
            errors.append(f"the header of {table} differs from the contract")
        elif source_rows == 0:
            errors.append(f"{table} has no rows")
        elif invalid_rows:
            rule_names = ", ".join(violated_rules)
            errors.append(
                f"{invalid_rows} of {source_rows} rows of {table} break {rule_names}"
            )
    if errors:
        raise DeliveryRefused("; ".join(errors), results)

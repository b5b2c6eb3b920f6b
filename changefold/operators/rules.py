"""Row-level validation rules, defined as named SQL predicates.

A predicate that evaluates to null counts as a violation, so null fields cannot bypass validation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project

Rules = Mapping[str, str]


def satisfies_all(rules: Rules) -> str:
    """Return a SQL predicate that is true when every rule passes."""
    return " AND ".join(f"({predicate})" for predicate in rules.values())


def violates_any(rules: Rules) -> str:
    """Return a SQL predicate that is true when any rule is violated, and false otherwise."""
    return f"(({satisfies_all(rules)}) IS NOT TRUE)"


def violation_bitmask(rules: Rules) -> str:
    """Return SQL for a bitmask of violated rules, with the first rule in the lowest bit."""
    return " + ".join(
        f"IF({rule}, 0, {2**bit})" for bit, rule in enumerate(rules.values())
    )


def violations(rows: DataFrame, rules: Rules, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and ``rule`` for each rule that a row violates, in a single scan.

    Valid rows are dropped by ``explode`` rather than by a filter. Spark would push a filter down
    and re-evaluate a computed column for every rule that references it.
    """
    rule_names_sql = ", ".join(
        f"IF(_bits & {2**bit} > 0, '{name}', NULL)" for bit, name in enumerate(rules)
    )
    flagged = project(rows, *columns, _bits=violation_bitmask(rules))
    exploded = project(
        flagged, *columns, rule=f"explode(IF(_bits > 0, array({rule_names_sql}), NULL))"
    )
    return exploded.filter("rule IS NOT NULL")


def violation_counts(rows: DataFrame, rules: Rules, keys: Sequence[str]) -> DataFrame:
    """Count violating rows (``bad_rows``), grouped by ``keys`` and ``rule``."""
    return aggregate(
        violations(rows, rules, keys), [*keys, "rule"], bad_rows="count(*)"
    )

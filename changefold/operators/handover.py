"""Validate multiple input folders at once, each against its own contract.

``files`` has one row per file: the folder's ``handover_id``, the relative ``path`` and ``content``.
Folder metadata is joined to each file's row before it is exploded into records, so large folders
never skew a join.
"""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.functions.text import (
    is_present,
    null_if_empty,
    price,
    string_array_literal,
    parse_whole_number,
)
from changefold.operators.intake import (
    BASELINE_COLUMNS,
    BASELINE_RULES,
    EVENT_COLUMNS,
    event_rules,
)
from changefold.operators.rules import Rules, violates_any, violations
from changefold.operators.skew import HotKeys
from changefold.operators.windows import group_size, add_window_columns, row_number
from changefold.sources.contract import (
    BASELINE_FILE,
    CONTRACT_FILE,
    EVENTS_FILE,
    POSITION_ORDER,
    parse_contracts,
)
from changefold.sources.csv_records import explode_records

ACCEPTED = "ACCEPTED"

_EVENT_RULES = event_rules("array_contains(batch_order, batch_id)")

# Acceptance checks in order of precedence, each mapped to its failure condition.
_ACCEPTANCE_CHECKS = {
    "CONTRACT": "usable IS NOT TRUE",
    "FILE_SET": "FILE_SET",
    "HEADERS": "BASE_HEADERS OR EVENT_HEADERS",
    "BASE_KEYS": "BASE_EMPTY OR BASE_KEYS",
    "BATCHES": "EVENTS_EMPTY OR UNDECLARED_BATCH",
    "POSITION_ORDER": "POSITION_ORDER",
    "BASE_FIELDS": "BASE_FIELDS",
    "EVENT_FIELDS": "EVENT_FIELDS",
}


def _select_file(files: DataFrame, path: str) -> DataFrame:
    return project(files.filter(f"path = '{path}'"), "handover_id", "content")


def parse_folder_contracts(files: DataFrame) -> DataFrame:
    """Parse each folder's contract file. See ``parse_contracts``."""
    return parse_contracts(_select_file(files, CONTRACT_FILE), "handover_id")


def parse_folder_records(files: DataFrame, folders: DataFrame, path: str) -> DataFrame:
    """Explode each folder's baseline or events file into records, with the ``folders`` columns."""
    columns = {BASELINE_FILE: BASELINE_COLUMNS, EVENTS_FILE: EVENT_COLUMNS}[path]
    return explode_records(
        _select_file(files, path).join(folders, "handover_id"), columns
    )


def scan_baselines(files: DataFrame) -> DataFrame:
    """Parse all baseline records into typed columns. Missing or invalid values become null."""
    return project(
        explode_records(_select_file(files, BASELINE_FILE), BASELINE_COLUMNS).filter(
            "record_no > 0"
        ),
        "handover_id",
        "record_no",
        product_id=null_if_empty("product_id"),
        name=null_if_empty("name"),
        price=price("price"),
        base_lsn=parse_whole_number("base_lsn", "BIGINT"),
    )


def scan_change_logs(files: DataFrame) -> DataFrame:
    """Parse all event records into typed columns. Missing or invalid values become null."""
    return project(
        explode_records(_select_file(files, EVENTS_FILE), EVENT_COLUMNS).filter(
            "record_no > 0"
        ),
        "handover_id",
        "record_no",
        **{
            column: null_if_empty(column)
            for column in ("event_id", "batch_id", "product_id", "op")
        },
        source_lsn=parse_whole_number("source_lsn", "BIGINT"),
        event_seq=parse_whole_number("event_seq", "INT"),
        name=null_if_empty("name"),
        price=price("price"),
    )


def flag_first_records(records: DataFrame) -> DataFrame:
    """Add ``is_first``, marking the first occurrence of each non-empty event id in a file."""
    numbered = add_window_columns(
        project(records, "*", _id="coalesce(event_id, '')"),
        keys=["handover_id", "_id"],
        order=["record_no"],
        identity=["handover_id", "record_no"],
        _copy=row_number(),
    )
    return project(
        numbered, *records.columns, is_first=f"{is_present('_id')} AND _copy = 1"
    )


def file_set_violations(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Report MISSING, UNEXPECTED or LISTED_TWICE paths in folders with a usable contract."""
    usable_contracts = contracts.filter("usable")
    expected_paths = project(
        usable_contracts,
        "handover_id",
        path="explode(exact_input_files)",
        listed="true",
    )
    per_path = aggregate(
        union(expected_paths, project(files, "handover_id", "path", listed="false")),
        ["handover_id", "path"],
        problem="""CASE
            WHEN bool_and(listed) THEN 'MISSING'
            WHEN count_if(listed) = 0 THEN 'UNEXPECTED'
            WHEN count_if(listed) > 1 THEN 'LISTED_TWICE'
        END""",
    )
    path_violations = per_path.filter("problem IS NOT NULL")
    hot_keys = HotKeys.find(files, ["handover_id"], identity=["handover_id", "path"])
    return hot_keys.join(
        path_violations, project(usable_contracts, "handover_id"), "left_semi"
    )


def _has_header(expected_header: str, required_columns: tuple[str, ...]) -> str:
    missing_count = (
        f"size(array_except({string_array_literal(required_columns)}, header))"
    )
    is_first_row = "coalesce(record_no, 1) = 1"
    return f"bool_or({is_first_row} AND header = {expected_header} AND {missing_count} = 0)"


def _baseline_findings(files: DataFrame, usable_contracts: DataFrame) -> DataFrame:
    """Compute baseline findings, grouped by folder and product id to detect duplicate ids."""
    records = parse_folder_records(
        files, project(usable_contracts, "handover_id", "base_headers"), BASELINE_FILE
    )
    return aggregate(
        project(records, "*", _id="coalesce(product_id, '')"),
        ["handover_id", "_id"],
        has_base_header=_has_header("base_headers", BASELINE_COLUMNS),
        BASE_EMPTY="bool_or(record_no IS NULL)",
        BASE_KEYS="count(*) > 1",
        BASE_FIELDS=f"bool_or(record_no > 0 AND (NOT intact OR {violates_any(BASELINE_RULES)}))",
    ).drop("_id")


def _event_findings(files: DataFrame, usable_contracts: DataFrame) -> DataFrame:
    is_undeclared_batch = violates_any({"BATCH": _EVENT_RULES["BATCH"]})
    folders = project(usable_contracts, "handover_id", "event_headers", "batch_order")
    return aggregate(
        parse_folder_records(files, folders, EVENTS_FILE),
        ["handover_id"],
        has_event_header=_has_header("event_headers", EVENT_COLUMNS),
        EVENTS_EMPTY="bool_or(record_no IS NULL)",
        UNDECLARED_BATCH=f"bool_or(record_no > 0 AND {is_undeclared_batch})",
        EVENT_FIELDS=f"bool_or(record_no > 0 AND (NOT intact OR {violates_any(_EVENT_RULES)}))",
    )


def _folder_findings(
    files: DataFrame, contracts: DataFrame, *extra_findings: DataFrame
) -> DataFrame:
    """Return one row per folder, with a column per finding that is true if it was detected."""
    usable_contracts = contracts.filter("usable")
    has_wrong_order = f"position_order <> {string_array_literal(POSITION_ORDER)}"
    findings = union(
        project(
            usable_contracts, "handover_id", "usable", POSITION_ORDER=has_wrong_order
        ),
        _baseline_findings(files, usable_contracts),
        _event_findings(files, usable_contracts),
        *extra_findings,
    )
    flag_columns = [name for name in findings.columns if name != "handover_id"]
    return project(
        aggregate(
            findings,
            ["handover_id"],
            **{name: f"bool_or({name})" for name in flag_columns},
        ),
        "*",
        BASE_HEADERS="has_base_header IS NOT TRUE",
        EVENT_HEADERS="has_event_header IS NOT TRUE",
    )


def conformance_violations(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every ``rule`` on headers, record sets, batches and position order that a folder breaks."""
    findings = _folder_findings(files, contracts)
    rules = [
        "BASE_HEADERS",
        "EVENT_HEADERS",
        "BASE_EMPTY",
        "EVENTS_EMPTY",
        "UNDECLARED_BATCH",
        "POSITION_ORDER",
    ]
    return (
        findings.unpivot("handover_id", rules, "rule", "broken")
        .filter("broken")
        .drop("broken")
    )


def record_violations(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Report each ``rule`` that a record violates, by ``path`` and ``record_no``.

    RECORD_SHAPE indicates too few fields, or malformed quoting or encoding. Folders without a
    usable contract are skipped.
    """
    usable_contracts = contracts.filter("usable")
    record_key = ["handover_id", "record_no"]
    baseline_records = add_window_columns(
        project(
            parse_folder_records(
                files, project(usable_contracts, "handover_id"), BASELINE_FILE
            ),
            "*",
            _id="coalesce(product_id, '')",
        ),
        keys=["handover_id", "_id"],
        order=["record_no"],
        identity=record_key,
        copies=group_size(),
    )
    event_records = parse_folder_records(
        files, project(usable_contracts, "handover_id", "batch_order"), EVENTS_FILE
    )

    def find_violations(records: DataFrame, path: str, rules: Rules) -> DataFrame:
        rules = {"RECORD_SHAPE": "intact", **rules}
        rule_violations = violations(records.filter("record_no > 0"), rules, record_key)
        return project(
            rule_violations, "handover_id", f"'{path}' AS path", "record_no", "rule"
        )

    baseline_rules = {**BASELINE_RULES, "DUPLICATE_KEY": "_id = '' OR copies = 1"}
    return union(
        find_violations(baseline_records, BASELINE_FILE, baseline_rules),
        find_violations(event_records, EVENTS_FILE, _EVENT_RULES),
    )


def validate_folders(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each folder's ``verdict``: its first failed check, or ACCEPTED."""
    findings = _folder_findings(
        files,
        contracts,
        project(files, "handover_id"),
        project(file_set_violations(files, contracts), "handover_id", FILE_SET="true"),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _ACCEPTANCE_CHECKS.items()
    )
    return project(
        findings, "handover_id", verdict=f"CASE {when_clauses} ELSE '{ACCEPTED}' END"
    )

"""Parsing and validation of the JSON contract that describes an input directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import project

# Expected input file names, and the only position order a contract may declare.
CONTRACT_FILE = "cdc_contract.json"
BASELINE_FILE = "base_catalog.csv"
EVENTS_FILE = "cdc_events.csv"
POSITION_ORDER = ["source_lsn", "event_seq", "event_id"]

_LIST_FIELDS = (
    "exact_input_files",
    "base_headers",
    "event_headers",
    "batch_order",
    "position_order",
)


@dataclass(frozen=True)
class Contract:
    """A well-formed contract. Extra JSON keys are ignored; decision rules are not configurable."""

    contract_id: str
    exact_input_files: list[str]
    base_headers: list[str]
    event_headers: list[str]
    batch_order: list[str]
    position_order: list[str]


def parse_contracts(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each row's ``content`` into a ``usable`` flag and the ``Contract`` fields.

    A contract is usable if it is a UTF-8 JSON object with a string ID and five lists of strings;
    otherwise its fields are null. ``batch_order`` is deduplicated, keeping the first occurrence.
    """
    # Fields are read as variants, since reading them as strings would also accept numbers.
    schema = ", ".join(f"{name} VARIANT" for name in ("contract_id", *_LIST_FIELDS))
    parsed_df = project(
        project(files_df, *passthrough_columns, text="string(content)"),
        *passthrough_columns,
        # The parser ignores content after a top-level object. Wrap it in an array to reject that.
        "is_valid_utf8(text) AND json_array_length(concat('[', text, ', 0]')) = 2 AS is_json",
        f"inline(array(from_json(text, '{schema}', map('allowSingleQuotes', 'false'))))",
    )
    array_exprs = {name: f"try_cast({name} AS ARRAY<STRING>)" for name in _LIST_FIELDS}
    conditions = ["is_json", "schema_of_variant(contract_id) = 'STRING'"]
    for name, array_expr in array_exprs.items():
        conditions.append(
            f"schema_of_variant({name}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
        )
        conditions.append(f"NOT exists({array_expr}, element -> element IS NULL)")
    field_exprs = {"contract_id": "try_cast(contract_id AS STRING)", **array_exprs}
    field_exprs["batch_order"] = f"array_distinct({array_exprs['batch_order']})"
    return project(
        project(parsed_df, "*", usable=f"({' AND '.join(conditions)}) IS TRUE"),
        *passthrough_columns,
        "usable",
        **{name: f"IF(usable, {expr}, NULL)" for name, expr in field_exprs.items()},
    )


def read_contract(spark: SparkSession, path: str) -> Contract | None:
    """Read the contract at ``path``, or return ``None`` if it is malformed."""
    row = parse_contracts(spark.read.format("binaryFile").load(path)).first()
    if row is None or not row.usable:
        return None
    return Contract(**{name: row[name] for name in ("contract_id", *_LIST_FIELDS)})

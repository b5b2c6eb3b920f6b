"""Catalog delivery pipeline: build six reports from raw inputs and publish them atomically.

The output directory is a ``Store`` whose latest commit points to the current delivery. A delivery
fails closed: any failure clears that pointer, so readers cannot mistake a stale delivery for the
current one. Earlier deliveries remain in storage and are accessible through earlier versions.

A delivery writes its tables in the same commit, so later batches can be applied incrementally.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import aggregate, project
from changefold.operators.dedup import (
    build_load_receipt,
    deduplicate_with_counts,
    delivery_counts,
)
from changefold.operators.intake import BASELINE_COLUMNS, EVENT_COLUMNS, seed_state
from changefold.operators.key_filter import BloomFilter
from changefold.operators.rules import Rules
from changefold.plans import stored
from changefold.plans.feed import Feed
from changefold.plans.gate import (
    DeliveryRefused,
    InputCheck,
    ValidatedInput,
    require_valid_inputs,
    validate_baseline,
    validate_log,
)
from changefold.plans.run import Run, measure_reapply_drift, require_no_drift
from changefold.session import run_concurrently
from changefold.sources.contract import (
    BASELINE_FILE,
    CONTRACT_FILE,
    EVENTS_FILE,
    POSITION_ORDER,
    Contract,
    read_contract,
)
from changefold.sources.csv_records import read_records
from changefold.sources.csv_splits import MalformedCsv
from changefold.sources.filesystem import FileSystem
from changefold.sources.store import Draft, Store
from changefold.sources.workspace import Workspace
from changefold.spec import CATALOG, BatchPlan

_RECORD_RULES: Rules = {"HEADERS": "header_matches", "RECORD_SHAPE": "intact"}


def get_published_reports_dir(spark: SparkSession, output_dir: str) -> str | None:
    """Return the current delivery's reports directory, or ``None`` if there is none."""
    head = Store(spark, output_dir).head()
    folder = head.notes.get("delivery")
    return folder and f"{head.store.root}/{folder}"


def get_draft_reports_dir(draft: Draft) -> str:
    """Return the draft's reports directory and mark it to become the current delivery on commit."""
    draft.notes["delivery"] = f"{draft.folder.name}/reports"
    return f"{draft.folder.path}/reports"


@contextmanager
def publishing(spark: SparkSession, output_dir: str) -> Iterator[Draft]:
    """Yield an empty draft and commit it on exit. On failure, unpublish the previous delivery."""
    draft = Store(spark, output_dir).draft()
    draft.clear()
    try:
        yield draft
        draft.commit()
    except BaseException as error:
        draft.folder.remove()
        draft.clear()
        draft.notes.update(delivery=None, failure=str(error))
        draft.commit()
        raise


def _sum_deliveries_by_id(counts: DataFrame) -> DataFrame:
    return aggregate(counts, ["event_id"], deliveries="sum(deliveries)")


def _append_delivery_counts(draft: Draft, df: DataFrame) -> DataFrame:
    counts = project(df, "event_id", "deliveries")
    return draft.append(
        "delivery_counts", counts, bucket_by=["event_id"], shrink=_sum_deliveries_by_id
    )


def _load_events(
    draft: Draft, deliveries_df: DataFrame, plan: BatchPlan, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Write deduplicated events and per-id counts. Only ids and redelivered rows are shuffled."""
    counts = _append_delivery_counts(draft, delivery_counts(deliveries_df))
    duplicate_filter = BloomFilter.broadcast(
        counts.filter("deliveries > 1"), ["event_id"], workspace.keep
    )
    events_df = deduplicate_with_counts(deliveries_df, repeated=duplicate_filter).drop(
        "deliveries"
    )
    return plan.number(stored.write_events(draft, events_df, batches=len(plan))), counts


def _validate_and_write(
    draft: Draft,
    baseline: ValidatedInput,
    log: ValidatedInput,
    plan: BatchPlan,
    contract_id: str,
    event_headers: Sequence[str] = EVENT_COLUMNS,
) -> list[InputCheck]:
    spark = draft.spark
    validation_results = run_concurrently(spark, baseline.check, log.check)
    require_valid_inputs(validation_results)
    with Workspace(spark) as workspace:
        seed_df, (events_df, counts) = run_concurrently(
            spark,
            lambda: workspace.keep(seed_state(baseline.rows)),
            lambda: _load_events(draft, log.rows.drop("bits"), plan, workspace),
        )
        run = Run.of_events(
            seed_df, events_df, counts, plan.frame(spark), plan.last, workspace
        )
        require_no_drift(run.drift)
        run_concurrently(
            spark,
            lambda: run.write_reports(get_draft_reports_dir(draft), contract_id),
            lambda: stored.overwrite_state(draft, run.tables.state),
            lambda: stored.add_decisions(draft, run.tables.ledger, batches=len(plan)),
            lambda: stored.overwrite_receipts(draft, run.tables.receipts),
        )
    draft.notes.update(
        contract_id=contract_id,
        event_headers=list(event_headers),
        batch_order=list(plan.ids),
        last_batch=plan.last,
        base_rows=validation_results[0].source_rows,
    )
    return validation_results


def deliver_feed(feed: Feed, output_dir: str) -> list[InputCheck]:
    """Publish a delivery from a feed already loaded as tables, and return the validation results.

    Raises:
        DeliveryRefused: If an input is empty or has any invalid row.
        DriftError: If reapplying the last batch is not idempotent.
    """
    with publishing(feed.spark, output_dir) as draft:
        baseline = validate_baseline(feed.baseline, {})
        log = validate_log(feed.log, feed.plan, {})
        return _validate_and_write(draft, baseline, log, feed.plan, feed.contract_id)


def _input_paths(
    fs: FileSystem, folder: str, output_dir: str, prefix: str = ""
) -> Iterator[str]:
    """Recursively yield relative file paths. A multi-part CSV input counts as one file."""
    for name, is_folder, _ in fs.entries(folder):
        path = f"{folder}/{name}"
        if not is_folder or prefix + name in (BASELINE_FILE, EVENTS_FILE):
            yield prefix + name
        elif not fs.is_same(path, output_dir):
            yield from _input_paths(fs, path, output_dir, f"{prefix}{name}/")


def _load_and_validate_contract(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Contract:
    """Read the input directory's contract and run all checks that do not require reading records."""
    fs = FileSystem(spark, input_dir)
    paths = (
        sorted(_input_paths(fs, input_dir, output_dir)) if fs.exists(input_dir) else []
    )
    if missing_files := {CONTRACT_FILE, BASELINE_FILE, EVENTS_FILE}.difference(paths):
        raise DeliveryRefused(f"the input folder lacks {sorted(missing_files)}")
    contract = read_contract(spark, f"{input_dir}/{CONTRACT_FILE}")
    if contract is None:
        raise DeliveryRefused(f"{CONTRACT_FILE} is not a usable contract")
    if paths != sorted(contract.exact_input_files):
        raise DeliveryRefused(
            f"the files are {paths}, not {contract.exact_input_files}"
        )
    for header, required_columns in (
        (contract.base_headers, BASELINE_COLUMNS),
        (contract.event_headers, EVENT_COLUMNS),
    ):
        if any(header.count(column) != 1 for column in required_columns):
            raise DeliveryRefused(
                f"the header {header} must name each of {list(required_columns)} once"
            )
    if contract.position_order != POSITION_ORDER:
        raise DeliveryRefused(f"the position order must be {POSITION_ORDER}")
    return contract


def _read_input(
    spark: SparkSession, path: str, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    try:
        return read_records(spark, path, header, columns)
    except MalformedCsv as error:
        raise DeliveryRefused(f"in {path}, {error}") from error


def deliver_folder(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Publish a delivery from an input directory, and return the published reports directory.

    The input contains ``cdc_contract.json``, ``base_catalog.csv`` and ``cdc_events.csv``, and is
    not modified. Each CSV may be a single file of any size or a directory of numbered part files.
    Record order is arrival order. An output directory nested in the input does not count as input.

    Raises:
        DeliveryRefused: If the files, headers, position order or any record violate
            the contract.
        DriftError: If reapplying the last batch is not idempotent.
    """
    with publishing(spark, output_dir) as draft, Workspace(spark) as workspace:
        contract = _load_and_validate_contract(spark, input_dir, output_dir)
        plan = BatchPlan(tuple(contract.batch_order))
        inputs = (
            (f"{input_dir}/{BASELINE_FILE}", contract.base_headers, BASELINE_COLUMNS),
            (f"{input_dir}/{EVENTS_FILE}", contract.event_headers, EVENT_COLUMNS),
        )
        raw_baseline_df, raw_log_df = run_concurrently(
            spark, *(partial(_read_input, spark, *args) for args in inputs)
        )
        baseline = validate_baseline(raw_baseline_df, _RECORD_RULES)
        log = validate_log(raw_log_df, plan, _RECORD_RULES)
        # Parse once and materialize, so that the published rows are exactly those validated.
        baseline_df, log_df = workspace.keep_all(baseline.rows, log.rows)
        baseline, log = baseline._replace(rows=baseline_df), log._replace(rows=log_df)
        _validate_and_write(
            draft, baseline, log, plan, contract.contract_id, contract.event_headers
        )
    return get_draft_reports_dir(draft)


def continue_delivery(
    spark: SparkSession, output_dir: str, batch_id: str, log_path: str
) -> str:
    """Apply a new batch to the current delivery's tables and republish all reports.

    The log is a CSV with the contract's header. It may have no records, or include redeliveries
    from earlier batches. The reports match those of a single delivery of all logs in order. A
    failure leaves the current delivery and its tables intact, so a corrected log can be retried.

    Raises:
        DeliveryRefused: If there is no current delivery, the batch was already applied,
            or the log is invalid.
        DriftError: If reapplying the new batch is not idempotent.
    """
    with Workspace(spark) as workspace, Store(spark, output_dir).draft() as draft:
        metadata = draft.notes
        batch = BatchPlan((batch_id,))
        if "batch_order" not in metadata:
            raise DeliveryRefused(
                f"{output_dir} has no current delivery of one catalog"
            )
        if batch_id in metadata["batch_order"]:
            raise DeliveryRefused(f"batch {batch_id!r} has been delivered already")
        plan = BatchPlan((*metadata["batch_order"], batch_id))
        raw_log_df = _read_input(
            spark, log_path, metadata["event_headers"], EVENT_COLUMNS
        )
        log = validate_log(raw_log_df, plan, _RECORD_RULES)
        log = log._replace(rows=workspace.keep(log.rows))
        if (validation_result := log.check()).invalid_rows:
            require_valid_inputs([validation_result])

        deduplicated_df = workspace.keep(deduplicate_with_counts(log.rows.drop("bits")))
        new_events_df = draft.base.unseen(
            "delivery_counts", deduplicated_df.drop("deliveries"), ["event_id"]
        )
        events_df, _ = run_concurrently(
            spark,
            lambda: stored.write_events(draft, new_events_df, batches=len(plan)),
            lambda: _append_delivery_counts(draft, deduplicated_df),
        )
        if late_event := events_df.filter(f"NOT {batch.declares}").first():
            raise DeliveryRefused(
                f"new event {late_event.event_id!r} names a batch that has closed"
            )
        stored.apply_batch_events(draft, events_df, batch)

        tables = stored.read_tables(draft.preview())
        counts = _sum_deliveries_by_id(draft.preview().table("delivery_counts"))
        load_receipt_df, drift_df = workspace.keep_all(
            build_load_receipt(counts),
            measure_reapply_drift(tables, events_df, batch_id, workspace),
        )
        require_no_drift(drift_df)
        baseline_count_df = project(
            spark.range(0, 1, 1, 1), base_rows=f"{metadata['base_rows']}L"
        )
        run = Run(
            CATALOG, baseline_count_df, events_df, tables, load_receipt_df, drift_df
        )
        run.write_reports(get_draft_reports_dir(draft), metadata["contract_id"])
        metadata["batch_order"] = list(plan.ids)
    return get_draft_reports_dir(draft)

"""Process many independent input folders in a single job, without looping over them."""

from pyspark.sql import DataFrame

from changefold.frames import project
from changefold.operators.constraints import run_violations
from changefold.operators.handover import (
    ACCEPTED,
    parse_folder_contracts,
    parse_folder_records,
    validate_folders,
)
from changefold.operators.intake import seed_state, type_baseline, type_deliveries
from changefold.plans.delivery import publishing, get_draft_reports_dir
from changefold.plans.run import Run, require_no_drift
from changefold.session import run_concurrently
from changefold.sources.contract import BASELINE_FILE, EVENTS_FILE
from changefold.sources.reports import write_report
from changefold.sources.workspace import Workspace
from changefold.spec import CATALOG

HANDOVERS = CATALOG.within("handover_id")
VERDICTS_REPORT = "handover_verdicts.csv"


def _run_accepted(
    files_df: DataFrame, accepted_df: DataFrame, workspace: Workspace
) -> Run:
    baselines_df = parse_folder_records(
        files_df, project(accepted_df, "handover_id"), BASELINE_FILE
    )
    logs_df = project(
        parse_folder_records(
            files_df, project(accepted_df, "handover_id", "batch_order"), EVENTS_FILE
        ),
        "*",
        batch_ord="int(array_position(batch_order, batch_id))",
        arrival_ord="record_no",
    )
    batches_df = project(
        accepted_df, "handover_id", "posexplode(batch_order) AS (place, batch_id)"
    )
    return Run.execute(
        seed=seed_state(type_baseline(baselines_df, "handover_id"), HANDOVERS),
        deliveries=type_deliveries(logs_df, "handover_id", "batch_ord"),
        batches=project(batches_df, "handover_id", "batch_id", batch_ord="place + 1"),
        last_batch=project(
            accepted_df, "handover_id", batch_id="try_element_at(batch_order, -1)"
        ),
        workspace=workspace,
        spec=HANDOVERS,
    )


def deliver_handovers(files_df: DataFrame, output_dir: str) -> str:
    """Publish reports for all folders that pass validation, and return the reports directory.

    The reports match those of a single delivery, with a leading ``handover_id`` column that they
    are sorted by. Combining the folders this way avoids writing millions of small files. All
    reports are published atomically. Rejected folders appear only in an additional verdicts report.
    """
    spark = files_df.sparkSession
    with Workspace(spark) as workspace, publishing(spark, output_dir) as draft:
        reports_dir = get_draft_reports_dir(draft)
        contracts_df = workspace.keep(parse_folder_contracts(files_df))
        validation_df = validate_folders(files_df, contracts_df)
        verdicts_df = workspace.keep(
            validation_df.join(contracts_df, "handover_id", "left")
        )
        accepted_df = verdicts_df.filter(f"verdict = '{ACCEPTED}'")
        run = _run_accepted(files_df, accepted_df, workspace)
        require_no_drift(run.drift)
        draft.forbid(run_violations(run.events, run.tables, HANDOVERS))
        run_concurrently(
            spark,
            lambda: run.write_reports(
                reports_dir, project(accepted_df, "handover_id", "contract_id")
            ),
            lambda: write_report(
                project(verdicts_df, "handover_id", "verdict"),
                f"{reports_dir}/{VERDICTS_REPORT}",
                ["handover_id"],
            ),
        )
    return reports_dir

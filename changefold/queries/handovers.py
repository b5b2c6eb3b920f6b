"""Queries that parse, validate and deliver handover folders for multiple independent catalogs."""

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import project
from changefold.operators import handover, landing
from changefold.plans.handovers import deliver_handovers
from changefold.plans.run import RECEIPTS_REPORT, SUMMARY_REPORT
from changefold.sources.reports import read_report
from changefold.sources.tables import RECEIPT_SCHEMA, read_table
from changefold.sources.workspace import keep, scratch_path


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "handover_files")


def contract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A register of every folder's contract id, batch order and position order, if it is usable."""
    contracts = handover.parse_folder_contracts(_files(spark, data_dir))
    return project(
        contracts,
        "handover_id",
        "usable",
        "contract_id",
        batches="array_size(batch_order)",
        batch_order="array_join(batch_order, ';')",
        last_batch="try_element_at(batch_order, -1)",
        position_order="array_join(position_order, ';')",
    )


def baseline_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse baseline CSVs to typed records, regardless of line endings, quoting or column order."""
    return handover.scan_baselines(_files(spark, data_dir))


def change_log_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse change log CSVs to typed, numbered records and flag each event's first delivery."""
    return handover.flag_first_records(
        keep(handover.scan_change_logs(_files(spark, data_dir)))
    )


def file_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unexpected files by comparing each folder with its contract's file set."""
    files = _files(spark, data_dir)
    return handover.file_set_violations(files, handover.parse_folder_contracts(files))


def contract_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contract violations per folder, so the sender can fix them in one pass."""
    files = _files(spark, data_dir)
    return handover.conformance_violations(
        files, keep(handover.parse_folder_contracts(files))
    )


def handover_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rule violations per record, so the sender can locate errors in a rejected folder."""
    files = _files(spark, data_dir)
    return handover.record_violations(
        files, keep(handover.parse_folder_contracts(files))
    )


def handover_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each folder based on its own contract, reporting the first failed check."""
    files = _files(spark, data_dir)
    return handover.validate_folders(
        files, keep(handover.parse_folder_contracts(files))
    )


def handover_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver every accepted folder, and return the published receipts with their contract IDs."""
    report_dir = deliver_handovers(
        _files(spark, data_dir), output_dir or scratch_path(spark)
    )
    key_schema = "handover_id BIGINT"
    receipts = read_report(
        spark, f"{report_dir}/{RECEIPTS_REPORT}", f"{key_schema}, {RECEIPT_SCHEMA}"
    )
    summaries = spark.read.json(
        f"{report_dir}/{SUMMARY_REPORT}", f"{key_schema}, contract_id STRING"
    )
    return summaries.join(receipts, "handover_id")


def file_digest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the landed files against the SHA-256 digests in their senders' manifests."""
    manifest = read_table(spark, data_dir, "handover_manifest")
    return landing.digest_violations(_files(spark, data_dir), manifest)


FILE_DIGEST_AUDIT_SQL = """
SELECT handover_id, path,
       CASE WHEN f.path IS NULL THEN 'MISSING'
            WHEN m.path IS NULL THEN 'UNEXPECTED'
            WHEN m.sha256 IS NULL THEN 'UNVERIFIED'
            WHEN m.sha256 <> sha256(content) THEN 'CHANGED' END AS problem,
       m.sha256 AS expected_sha256, sha256(content) AS actual_sha256,
       octet_length(content) AS size_bytes
FROM handover_files f FULL JOIN handover_manifest m USING (handover_id, path)
WHERE problem IS NOT NULL"""


def resent_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier folders, ignoring line endings, so none is delivered twice."""
    return landing.find_duplicate_folders(
        landing.folder_fingerprints(_files(spark, data_dir))
    )


RESENT_HANDOVERS_SQL = r"""
WITH folders AS (
    SELECT handover_id, list((path, content) ORDER BY path) AS exact,
           list((path, replace(content::VARCHAR, '\x0D\x0A', '\x0A')) ORDER BY path) AS with_lf
    FROM handover_files GROUP BY handover_id
)
SELECT handover_id, first(handover_id) OVER copies AS original_id,
       exact = first(exact) OVER copies AS same_bytes
FROM folders
WINDOW copies AS (PARTITION BY with_lf ORDER BY handover_id)
QUALIFY handover_id > original_id"""

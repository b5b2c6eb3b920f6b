"""Schemas and I/O for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

STATE_SCHEMA = """product_id STRING, name STRING, price DECIMAL(10,2), is_deleted BOOLEAN,
    last_lsn BIGINT, last_seq INT, last_event_id STRING"""
LEDGER_SCHEMA = """event_id STRING, batch_id STRING, product_id STRING, decision STRING,
    winner_event_id STRING, decided_against_lsn BIGINT, decided_against_seq INT,
    decided_against_event_id STRING"""
RECEIPT_SCHEMA = """batch_id STRING, raw_events BIGINT, applied BIGINT, stale BIGINT,
    superseded BIGINT, state_rows BIGINT, active_rows BIGINT, deleted_rows BIGINT"""

SCHEMAS = {
    # A single catalog's raw, unparsed feed, and a downstream replica of its state.
    "base_catalog": "product_id STRING, name STRING, price STRING, base_lsn STRING",
    "cdc_events": """arrival_ord BIGINT, event_id STRING, batch_id STRING, product_id STRING,
        op STRING, source_lsn STRING, event_seq STRING, name STRING, price STRING""",
    "batch_plan": "batch_id STRING, batch_ord INT",
    "mirror_state": STATE_SCHEMA,
    # Input directories for multiple catalogs (one row per file), and the senders' manifests.
    "handover_files": "handover_id BIGINT, path STRING, content BINARY",
    "handover_manifest": "handover_id BIGINT, path STRING, sha256 STRING",
    # Inputs and outputs of historical runs.
    "stored_base": """run_id BIGINT, product_id STRING, name STRING, price DECIMAL(10,2),
        base_lsn BIGINT""",
    "stored_events": """run_id BIGINT, event_id STRING, batch_id STRING, product_id STRING,
        op STRING, source_lsn BIGINT, event_seq INT, name STRING, price DECIMAL(10,2)""",
    "stored_state": f"run_id BIGINT, {STATE_SCHEMA}",
    "stored_ledger": f"run_id BIGINT, {LEDGER_SCHEMA}",
    "stored_receipts": f"run_id BIGINT, {RECEIPT_SCHEMA}",
}

# A small dictionary fits low-cardinality columns (op, decision) and makes IDs and names, which
# overflow any size, fall back early. Zstd level 1 is as fast as Snappy and compresses better.
PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 32 * 2**10,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
# Up to this many partitions, skip the shuffle and let each task write one file per partition.
FILES_PER_TASK = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream a table from Parquet files in ``landing_dir`` and its subdirectories."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        landing_dir, recursiveFileLookup=True
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    max_partitions: int | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet to a new directory and read it back.

    ``max_partitions`` is an upper bound on the number of distinct ``partition_by`` values. If it is
    unknown or exceeds ``FILES_PER_TASK``, rows are rebalanced by partition to avoid small files.
    """
    skip_rebalance = max_partitions is not None and max_partitions <= FILES_PER_TASK
    output_df = (
        df.hint("rebalance", partition_by)
        if partition_by and not skip_rebalance
        else df
    )
    output_df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*df.columns) if partition_by else stored_df

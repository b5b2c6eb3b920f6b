"""Parquet directories bucketed and sorted by a join key to avoid shuffles.

Spark supports bucketing only for catalog tables, so each directory is temporarily registered as an
external table while writing or planning a read. Dropping the table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.sources.tables import PARQUET_OPTIONS


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"changefold_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(df: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Write one file per bucket to ``path``, which must not already exist."""
    writer = df.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, **PARQUET_OPTIONS)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read the output of ``write_buckets``. The key and bucket count must match the write."""
    key_columns = ", ".join(key)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {buckets} BUCKETS
            LOCATION '{escaped_path}'"""
        )
        # Spark 4.1 plans a union of bare columnar scans as if it preserved bucketing, but then
        # concatenates their partitions. This always-true filter forces a bucket-by-bucket union.
        return spark.table(table_name).filter(
            f"{key[0]} IS NULL OR {key[0]} IS NOT NULL"
        )

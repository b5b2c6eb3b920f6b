"""Reader that loads a landing zone of input directories as a DataFrame with one row per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from changefold.sources.filesystem import FileSystem


def read_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return ``handover_id`` (the input directory name), ``path`` and ``content`` for each file.

    Spark's file sources skip empty files and names starting with a dot or underscore, but file set
    validation must detect these unexpected files. Executors therefore list and read the directories
    through Arrow, so ``root`` must be on a file system that ``pyarrow.fs`` supports.
    """
    filesystem, base_path = fs.FileSystem.from_uri(FileSystem(spark, root).uri(root))
    schema = pa.schema(
        {"handover_id": pa.string(), "path": pa.string(), "content": pa.binary()}
    )

    def list_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = filesystem.get_file_info(fs.FileSelector(base_path))
        names = [
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        ]
        yield pa.record_batch({"name": pa.array(names, pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            folder = f"{base_path.rstrip('/')}/{name}"
            for entry in filesystem.get_file_info(
                fs.FileSelector(folder, recursive=True)
            ):
                if entry.is_file:
                    with filesystem.open_input_file(entry.path) as stream:
                        content = stream.read()
                    relative_path = entry.path.removeprefix(f"{folder}/")
                    yield pa.record_batch(
                        [[name], [relative_path], [content]], schema=schema
                    )

    folders_df = spark.range(0, 1, 1, 1).mapInArrow(list_folders, "name STRING")
    repartitioned_df = folders_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "name"
    )
    return repartitioned_df.mapInArrow(read_files, from_arrow_schema(schema))

"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes the output of the previous stage and the data directory containing the labels and
the benchmark. All but the last return the ``documents`` columns and drop any others. See each stage
for its handling of nulls, empty and long texts, ties and duplicate rows. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.decontamination import drop_contaminated
from changefold.llm.line_dedup import strip_boilerplate
from changefold.llm.mixing import build_mixed_texts
from changefold.llm.queries import standard_mix, toxicity_model
from changefold.llm.simhash import drop_near_duplicates
from changefold.llm.tables import read_text_table
from changefold.llm.toxicity import drop_toxic
from changefold.sources.workspace import Workspace, keep

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Each row is scored only on its full text, treating null as empty."""
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines repeated within a source and recompute ``n_chars``.

    Null is treated as its own source. All rows are retained, including duplicates and rows left
    empty, and null text stays null.
    """
    cleaned_df = strip_boilerplate(docs.select(*DOCUMENT_COLUMNS), F.col("source"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-ID row per near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark anywhere. Null and empty texts are retained."""
    benchmark_df = read_text_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return text segments in training order, defined by ``slot`` and ``slot_offset``.

    Null is treated as its own source, duplicate rows count once, and texts without words are
    excluded.
    """
    return build_mixed_texts(docs, standard_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output in shared storage."""
    docs = read_text_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))

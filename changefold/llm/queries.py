"""Predefined jobs that apply each text operator to a full table in a data directory.

Jobs that can be expressed in DuckDB SQL are followed by an equivalent reference query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.frames import project
from changefold.llm.columns import collapse_whitespace, text_or_empty
from changefold.llm.decontamination import contamination_report
from changefold.llm.exact_dedup import exact_duplicate_groups
from changefold.llm.html_extract import extract_main_text, fit_block_labeller
from changefold.llm.line_dedup import MAX_RATIO, MIN_PAGES, remove_boilerplate
from changefold.llm.mixing import Mix, plan_mix, count_sampled_tokens
from changefold.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from changefold.llm.simhash import near_duplicate_groups
from changefold.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from changefold.llm.tables import read_text_table
from changefold.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from changefold.llm.warc import index_pages, read_archives, write_archives
from changefold.sources.workspace import scratch_path

_IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id retained for that group."""
    return exact_duplicate_groups(read_text_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
      FROM documents)
WINDOW same AS (PARTITION BY spaced)
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, then read and index them."""
    files = write_archives(
        read_text_table(spark, data_dir, "pages"), scratch_path(spark)
    )
    return index_pages(read_archives(files)).drop("url")


WARC_ROUND_TRIP_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to, true AS intact
FROM (SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
             CASE WHEN strlen(html) >= 1000
                  THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
      FROM (SELECT page_id, coalesce(html, '') AS html FROM pages))
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by known pattern, a digest of those matches, all spans."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return scan_secrets(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_text_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_text_table(spark, data_dir, "documents")
    scores_df = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scores_df.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labels in ``data_dir``, holding out 20% of the ids for evaluation."""
    train_labels_df = read_text_table(spark, data_dir, "labels").filter(
        f"NOT ({_IS_HELD_OUT})"
    )
    return fit_toxicity(read_text_table(spark, data_dir, "documents"), train_labels_df)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_text_table(spark, data_dir, "pages")
    texts_df = extract_main_text(pages, fit_block_labeller(pages))
    return project(texts_df, "*", n_chars="CAST(length(text) AS BIGINT)")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and count the dropped lines."""
    cleaned_df = remove_boilerplate(
        read_text_table(spark, data_dir, "documents"), F.col("source")
    )
    return cleaned_df.select("doc.doc_id", "doc.source", "text", "n_lines", "n_dropped")


BOILERPLATE_REMOVAL_SQL = rf"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS line_no
          FROM documents WHERE text <> '')
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, line_no,
           content <> '' AND pages >= {MIN_PAGES} AND pages / site_pages > {MAX_RATIO} AS goes
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages
          FROM lines) l
    JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
)
SELECT doc_id, source,
       CASE WHEN d.text IS NOT NULL THEN
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') END AS text,
       count(line) AS n_lines, count(line) FILTER (goes) AS n_dropped
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source, d.text
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and cleaned text digest."""
    deduplicated_df = remove_repeated_passages(
        read_text_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.trim(collapse_whitespace(text_or_empty())), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = rf"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                     ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING)
), repeats AS (
    SELECT *, length = {WINDOW_WORDS}
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place
                                       ROWS {WINDOW_WORDS - 1} PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and its longest overlap."""
    return contamination_report(
        read_text_table(spark, data_dir, "documents"),
        read_text_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled token count in the standard mix, with its source's target."""
    return count_sampled_tokens(
        standard_mix(read_text_table(spark, data_dir, "documents"))
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a 150% token budget over at most two epochs, cycling weights 5, 2, 1 by source name."""
    weight_idx = "(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3"
    weights_df = project(
        docs.select("source").distinct(),
        "source",
        weight=f"array(5, 2, 1)[{weight_idx}]",
    )
    return plan_mix(docs, weights_df, budget_ratio=1.5, max_epochs=2)

"""Remove boilerplate lines that repeat across a site's pages, such as menus and notices.

Frequency is computed per site, so a line that is boilerplate on one host is kept when another host
quotes it. Lines are counted by 64-bit hash. Regardless of page count, a site's boilerplate is
bounded by its average lines per page divided by the ratio, so it is stored as one row per site.
Spark broadcasts these rows when small enough, and otherwise splits skewed sites in a shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.frames import aggregate, project
from changefold.llm.columns import WHITE_SPACE, let
from changefold.sources.workspace import keep

MAX_RATIO = 0.02
MIN_PAGES = 5


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def remove_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its cleaned ``text``, n_lines and n_dropped.

    A line is dropped if it appears on strictly more than ``max_ratio`` of its host's pages and on
    at least ``min_pages`` pages, which protects small sites. Lines are split on line feeds, trimmed
    for comparison and counted once per page. Blank lines are always kept.

    Every row counts as a page, including duplicates and rows with a null id. Pages with a null host
    are grouped as one site. Null or empty text has zero lines and is returned unchanged. A page
    whose lines are all dropped gets empty text. Texts are never truncated, and empty input yields
    an empty DataFrame.
    """
    pages = docs.select(
        F.struct("*").alias("doc"), F.struct(host.alias("host")).alias("site")
    )
    text = F.col("doc.text")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())
    hashed_df = pages.select("site", F.transform(lines, _line_hash).alias("lines"))

    def build_result(original_lines: Column, retained_lines: Column) -> Column:
        n_dropped = F.size(original_lines) - F.size(retained_lines)
        return F.struct(
            F.when(n_dropped > 0, F.array_join(retained_lines, "\n"))
            .otherwise(text)
            .alias("text"),
            F.size(original_lines).cast("long").alias("n_lines"),
            n_dropped.cast("long").alias("n_dropped"),
        )

    def clean_lines(original_lines: Column) -> Column:
        filtered = F.filter(
            original_lines,
            lambda line: ~_in_sorted_array(_line_hash(line), F.col("boilerplate")),
        )
        return let(
            filtered,
            lambda retained_lines: build_result(original_lines, retained_lines),
        )

    joined_df = pages.join(
        keep(_find_boilerplate_hashes(hashed_df, max_ratio, min_pages)), "site", "left"
    )
    return joined_df.select("doc", F.inline(F.transform(F.array(lines), clean_lines)))


def strip_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Apply ``remove_boilerplate`` to the text of ``docs``, preserving all rows and columns."""
    cleaned_df = remove_boilerplate(docs, host, max_ratio, min_pages)
    return cleaned_df.withColumn(
        "doc", F.col("doc").withField("text", F.col("text"))
    ).select("doc.*")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return let(trimmed, lambda value: F.when(value != "", F.xxhash64(value)))


def _in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Test membership in an ascending array by binary search. False if either argument is null."""

    def binary_search(target: Column) -> Column:
        def advance_lower_bound(low: Column, bit: Column) -> Column:
            middle = low + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(F.get(sorted_array, middle) <= target, middle).otherwise(low)

        bits = F.sequence(
            F.log2(F.array_size(sorted_array)).cast("int"), F.lit(0), F.lit(-1)
        )
        return (
            F.get(sorted_array, F.aggregate(bits, F.lit(0), advance_lower_bound))
            == target
        )

    return F.coalesce(let(value, binary_search), F.lit(False))


def _find_boilerplate_hashes(
    hashed_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each site's boilerplate line hashes in ascending order."""
    lines_df = project(
        hashed_df, "site", line="explode(array_distinct(array_compact(lines)))"
    )
    repeated_df = aggregate(lines_df, ["site", "line"], pages="count(*)").filter(
        f"pages >= {min_pages}"
    )
    # Materialize the totals: Spark cannot split a skewed join if the other side is an aggregation.
    totals_df = keep(aggregate(hashed_df, ["site"], site_pages="count(*)"))
    frequent_df = repeated_df.join(totals_df, "site").filter(
        F.col("pages") / F.col("site_pages") > max_ratio
    )
    return aggregate(
        frequent_df, ["site"], boilerplate="sort_array(collect_list(line))"
    )

from pyspark.sql import functions as F

from changefold.llm.line_dedup import remove_boilerplate, strip_boilerplate, url_host
from tests.llm.corpus import (
    check_and_drop_passthrough_columns,
    create_df_with_conflicting_columns,
)
from tests.support import bag

SCHEMA = "doc_id BIGINT, text STRING, url STRING"


def test_computes_line_frequency_per_host(spark):
    large_site = "https://Big.example/"
    small_site = "http://small.example/"
    pages = [
        (1, "menu\none\n\nhalf\nmenu", large_site + "1", "one\n\nhalf"),
        (2, " menu\r\ntwo\n\nhalf", large_site + "2", "two\n\nhalf"),
        (3, "menu\n\n", large_site.lower(), "\n"),
        (4, "echo\necho\necho", large_site + "4", "echo\necho\necho"),
        (5, "menu\nsign", small_site + "5", "menu"),
        (6, "sign", small_site + "6", ""),
        (7, "alone", "http://third.example/", "alone"),
    ]
    docs = create_df_with_conflicting_columns(
        spark, [page[:3] for page in pages], SCHEMA
    )
    cleaned_df = strip_boilerplate(docs, url_host("url"), max_ratio=0.5, min_pages=2)
    assert bag(check_and_drop_passthrough_columns(cleaned_df, 3)) == bag(
        (n, text, url) for n, _, url, text in pages
    )


def test_handles_edge_case_rows(spark):
    body = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (None, "menu\na", None),
        (None, "b\nmenu", "not a url"),
        (1, "menu\nc", None),
        (1, "menu\nc", None),
        (2, None, None),
        (3, "", None),
        (4, body.replace("\n", "\nmenu\n"), None),
    ]
    cleaned_df = remove_boilerplate(
        create_df_with_conflicting_columns(spark, rows, SCHEMA),
        url_host("url"),
        min_pages=3,
    )
    assert bag(cleaned_df.select("doc.doc_id", "text", "n_lines", "n_dropped")) == bag(
        [
            (None, "a", 2, 1),
            (None, "b", 2, 1),
            (1, "c", 2, 1),
            (1, "c", 2, 1),
            (2, None, 0, 0),
            (3, "", 0, 0),
            (4, body, 99_999, 49_999),
        ]
    )


def test_handles_site_with_thousands_of_boilerplate_lines(spark):
    menu = "".join(f"entry {i}\n" for i in range(4096))
    rows = [(doc_id, f"{menu}page {doc_id}", "site") for doc_id in range(5)]
    cleaned_df = strip_boilerplate(
        create_df_with_conflicting_columns(spark, rows, SCHEMA), F.col("url")
    )
    assert bag(check_and_drop_passthrough_columns(cleaned_df, 3)) == bag(
        (n, f"page {n}", "site") for n in range(5)
    )


def test_handles_empty_input(spark):
    assert (
        check_and_drop_passthrough_columns(
            strip_boilerplate(
                create_df_with_conflicting_columns(spark, [], SCHEMA), F.col("url")
            ),
            3,
        )
        == []
    )

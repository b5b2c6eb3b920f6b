import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from changefold.llm import queries
from changefold.llm.tables import SCHEMAS
from changefold.sources.workspace import keep
from tests.llm.corpus import generate_text, create_df_with_conflicting_columns
from tests.support import to_arrow_table, assert_matches_sql, bag, read_rows

WITH_SQL = [
    "exact_duplicates",
    "warc_round_trip",
    "boilerplate_removal",
    "repeated_passages",
]
WITHOUT_SQL = {
    "secret_findings": "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:",
    "near_duplicates": "fingerprint:string,component_id:bigint",
    "toxicity_scores": "held_out:boolean,score:double,predicted:int",
    "benchmark_contamination": "contaminated:boolean,n_items:bigint",
    "source_mix": "size:bigint,source_size:bigint,target:double,taken:bigint",
}


def write_folder(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, medium_data, name):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, medium_data), medium_data, sql)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_returns_one_row_per_document(spark, small_data, name):
    result_df = getattr(queries, name)(spark, small_data)
    assert result_df.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{WITHOUT_SQL[name]}"
    )
    assert bag(row[:1] for row in result_df.collect()) == bag(
        row[:1] for row in read_rows(small_data, "documents")
    )


@pytest.mark.parametrize("name", [*WITH_SQL, *WITHOUT_SQL, "page_texts"])
def test_query_handles_empty_tables(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_folder(tmp_path)).collect() == []


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # "grakk" is a placeholder for an insult.
    item = generate_text("item", 20)
    long_text = generate_text("long", 100_000).replace("w", "v")
    toxic = [
        (n, f"menu\n{generate_text(n, 8)} grakk", "en", "news", 0) for n in range(30)
    ]
    clean = [
        (n, f"menu\n{generate_text(n, 8)}", "en", "news", 0) for n in range(30, 130)
    ]
    edge_cases = [(None, long_text, None, None, None), (200, None, None, None, None)]
    edge_cases += [(201, generate_text(201, 8), "en", "news", 0)]
    duplicates = [
        (202, "", "en", "news", 0),
        (203, generate_text(30, 8).upper(), "en", "blog", 0),
        edge_cases[-1],
    ]
    contaminated = [(204, f"so {item}", "en", "blog", 0)]
    rows = toxic + clean + edge_cases + duplicates + contaminated
    labels = [(row[0], 1, int(row in toxic)) for row in toxic + clean]
    folder = write_folder(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, item)]
    )

    def strip_menu(*groups):
        for doc_id, text, lang, source, _ in sum(groups, []):
            text = text and text.removeprefix("menu\n")
            yield doc_id, text, lang, source, None if text is None else len(text)

    expected_by_stage = [
        clean + edge_cases + duplicates + contaminated,
        strip_menu(clean, edge_cases, duplicates, contaminated),
        strip_menu(clean, edge_cases, contaminated),
        strip_menu(clean, edge_cases),
    ]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(filter_stages, expected_by_stage, strict=True):
        result_df = keep(
            stage(
                spark,
                create_df_with_conflicting_columns(spark, rows, SCHEMAS["documents"]),
                folder,
            )
        )
        rows = list(bag(result_df).elements())
        assert tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS and bag(
            rows
        ) == bag(expected_rows)
    segments = mix_stage(
        spark,
        create_df_with_conflicting_columns(spark, rows, SCHEMAS["documents"]),
        folder,
    ).collect()
    assert sum(len(segment.text.split()) for segment in segments) == 1.5 * (
        100_000 + 101 * 8
    )

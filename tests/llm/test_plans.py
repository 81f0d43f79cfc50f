"""Check that each plan preserves its input row count and matches its reference SQL, if defined."""

import duckdb
import pyarrow as pa
import pytest

from shopstream.llm import __main__ as command_line
from shopstream.llm import plans
from tests.compare import assert_same_table
from tests.llm.corpora import SCHEMAS, read_table_rows

TABLE_BY_PLAN = {
    "document_fingerprints": "documents",
    "quality_scores": "documents",
    "texts_without_boilerplate": "documents",
    "simhash_groups": "documents",
    "url_verdicts": "pages",
    "predicted_languages": "documents",
    "repeated_passage_digests": "documents",
    "encoded_documents": "documents",
    "page_texts": "pages",
    "benchmark_overlap": "documents",
}
SQL_BY_PLAN = {
    name: statement
    for name in TABLE_BY_PLAN
    if (statement := getattr(plans, f"{name.upper()}_SQL", None))
}


def assert_plan_matches_expected(spark, plan_name: str, data_dir: str) -> None:
    result = getattr(plans, plan_name)(spark, data_dir).toArrow()
    assert result.num_rows == len(read_table_rows(data_dir, TABLE_BY_PLAN[plan_name]))
    if plan_name in SQL_BY_PLAN:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
            assert_same_table(result, pa.table(connection.sql(SQL_BY_PLAN[plan_name])))


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_sql_on_sample_corpus(spark, sample_corpus, together, name):
    together(
        lambda name: assert_plan_matches_expected(spark, name, sample_corpus), name
    )


@pytest.mark.parametrize("name", TABLE_BY_PLAN)
def test_plan_handles_edge_cases_without_broadcast_joins(
    spark, odd_corpus, no_broadcast, together, name
):
    together(lambda name: assert_plan_matches_expected(spark, name, odd_corpus), name)


@pytest.mark.parametrize("name", TABLE_BY_PLAN)
def test_plan_handles_empty_tables(spark, empty_corpus, together, name):
    together(lambda name: assert_plan_matches_expected(spark, name, empty_corpus), name)


def test_cli_writes_plan_output(spark, monkeypatch, odd_corpus, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["url-verdicts", odd_corpus, str(tmp_path / "verdicts.parquet")])
    assert {row["verdict"] for row in read_table_rows(tmp_path, "verdicts")} == {
        "allow",
        "block",
    }

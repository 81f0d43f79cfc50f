import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, lit, spark_partition_id

from shopstream.llm.site_lines import drop_boilerplate_lines
from tests.llm.corpora import CONFLICTING_COLUMNS, make_df, with_conflicting_columns

PAGES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source": pa.string(), "text": pa.string()}
)


def run_drop_boilerplate_lines(spark, pages: list[tuple], **kwargs) -> list[tuple]:
    df = make_df(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [row[2:] for row in sorted(drop_boilerplate_lines(df, **kwargs).collect())]


def test_line_frequency_is_computed_per_host(spark):
    above_threshold = [("small", f"Menu\nown {n}") for n in range(3)] + [
        ("small", "alone")
    ]
    at_threshold = [("large", "Menu\nMenu")] * 3 + [
        ("large", None),
        ("large", ""),
        ("large", "alone"),
    ]
    assert run_drop_boilerplate_lines(
        spark, above_threshold + at_threshold, max_ratio=0.5
    ) == [
        *((f"own {n}", 2, 1) for n in range(3)),
        ("alone", 1, 0),
        *[("Menu\nMenu", 2, 0)] * 3,
        (None, 0, 0),
        ("", 1, 0),
        ("alone", 1, 0),
    ]


def test_ignores_surrounding_whitespace_and_keeps_blank_lines_and_small_hosts(spark):
    pages = [
        (None, "Menu\r\n\n a"),
        (None, "\n\tMenu \n"),
        (None, "Menu"),
        ("tiny", "Menu"),
        ("tiny", "Menu"),
    ]
    assert [text for text, *_ in run_drop_boilerplate_lines(spark, pages)] == [
        "\n a",
        "\n",
        "",
        "Menu",
        "Menu",
    ]


def test_drops_shared_lines_from_very_long_pages(spark):
    shared_text = "\n".join(f"line {n}" for n in range(50_000))
    assert run_drop_boilerplate_lines(
        spark, [("a", f"{shared_text}\nown {n}") for n in range(3)]
    ) == [(f"own {n}", 50_001, 50_000) for n in range(3)]


def test_copies_once_counts_duplicate_pages_once_in_line_frequency(spark):
    duplicates = [("a", "Story\nEnd")] * 20 + [("a", "End \n\nStory")]
    others = [("a", f"Menu\nown {n}") for n in range(3)] + [("a", None), ("a", "")]
    texts = [
        text
        for text, *_ in run_drop_boilerplate_lines(
            spark, duplicates + others, max_ratio=0.5, copies_once=True
        )
    ]
    assert texts == [
        *(text for _, text in duplicates),
        "own 0",
        "own 1",
        "own 2",
        None,
        "",
    ]


def test_host_with_only_duplicate_pages_does_not_skew_partitions(
    spark, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = spark.range(0, 6_000, numPartitions=24).selectExpr(
        "'hot' AS source", "'Story' AS text"
    )
    result_df = drop_boilerplate_lines(pages_df, copies_once=True)
    partition_counts = (
        result_df.groupBy(spark_partition_id())
        .agg(count_if(col("text") == "Story"))
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 6_000
    assert max(count for _, count in partition_counts) < 2_500


def test_preserves_other_columns(spark):
    result_df = drop_boilerplate_lines(
        with_conflicting_columns(
            make_df(spark, [(None, "a", "x\ny")] * 3, PAGES_SCHEMA), "N_LINES"
        )
    )
    assert result_df.columns == [
        *PAGES_SCHEMA.names,
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert (
        result_df.collect()
        == [(None, "a", "", *["mine"] * len(CONFLICTING_COLUMNS), 2, 2)] * 3
    )


def test_hot_host_does_not_skew_partitions_and_plan_has_no_python_operators(
    spark, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text_col = format_string("Menu\nown %d", "id").alias("text")
    result_df = drop_boilerplate_lines(
        spark.range(0, 6_000, numPartitions=24).select(
            lit("hot").alias("source"), text_col
        )
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id()).agg(F.sum("n_dropped")).collect()
    )
    assert sum(dropped for _, dropped in partition_counts) == 6_000
    assert max(dropped for _, dropped in partition_counts) < 2_500
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))

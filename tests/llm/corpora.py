"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "ÀÉ İß\u00a0ǅ 😀 漢字\x00\x1f\u2028 end ",
    "One\tTWO\n\nthree",
]

# Column names that operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row others host lines line boilerplate host_pages kept before count size first member component cell bundle "
    "rows document position chunk label draw features values digest _salt a.b we`ird"
).split()


def prose(seed: object, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))


def make_df(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    return spark.createDataFrame(_table(rows, schema))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows and IDs, shared lines and passages, and a long text."""
    passage = prose("passage", 60)
    question = prose("question", 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"Accept our cookies\n{prose(n, 40)}\n\n{passage * (n % 3 == 0)}\n Accept our cookies\r"
            for n in range(12)
        ),
        f"{prose('long', 30_000)} {question.upper()} {passage}",
        f"{question.replace(' ', ', ')} yes-or-NO",
    ]
    rows = [
        (n, text, ("en", "fr", None)[n % 3], ("a", None)[n % 2], len(text or ""))
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[9],
        rows[9],
        (9, prose("other", 30), "en", "a", None),
        (None, passage, "en", "b", 1),
        (None,) * 5,
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "HTTP://WWW.Example.COM/en/1?x=/es/",
        "http://example.com",
        "a://net/es/#f",
    ]
    urls += [
        "http://m.example.com/en/",
        "http://badexample.com/en/",
        "http://example.com:80/en/",
        "://a.net/esx/://b",
    ]
    pages = [
        (n, url, (None, "", "<p>Some text.", "<<>")[n % 4])
        for n, url in enumerate(urls)
    ]
    benchmark_items = [
        (1, question),
        (10, question),
        (2, "Yes or no?"),
        (2, "three"),
        (3, None),
        (4, "?!"),
        (None, "x"),
    ]
    return {
        "documents": rows,
        "pages": [*pages, pages[3], (None, "http://b.net/fr/x", None)],
        "benchmark": [*benchmark_items, benchmark_items[0]],
        "labels": [
            (7, 1, 0),
            (7, 1, 0),
            (8, 1, None),
            (9, 1, 0),
            (10, 0, 0),
            (None, 1, 0),
            (999, 1, 0),
        ],
    }


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )

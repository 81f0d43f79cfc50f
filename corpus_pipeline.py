"""Preprocess raw documents into token IDs: `python corpus_pipeline.py DATA_DIR OUTPUT`.

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the previous stage's output,
and all but the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, struct

from shopstream.llm.corpus import read_table
from shopstream.llm.decontamination import drop_contaminated
from shopstream.llm.language import filter_by_language_confidence, train_language_model
from shopstream.llm.pieces import encode_pieces, load_model
from shopstream.llm.simhash import drop_near_duplicates
from shopstream.llm.site_lines import drop_boilerplate_lines
from shopstream.llm.tasks import quoted
from shopstream.scratch import materialize
from shopstream.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and filter all documents by its confidence.

    Drops rows whose text is null or has no letters. A null `lang` only excludes a row from training.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute `n_chars`. Keeps all rows, including null texts.

    Duplicate documents are counted once, so the copy retained by the next stage does not lose its text.
    """
    packed_df = docs.select(
        struct(*map(quoted, docs.columns)).alias("row"), "source", "text"
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return (
        drop_boilerplate_lines(packed_df, copies_once=True)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. This also deduplicates identical rows and blank texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Null and empty texts are always kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `token_ids` and `n_tokens` (null and 0 for null text).

    `round_trip` indicates whether decoding the IDs reproduces the original text. No rows are dropped.
    """
    encoded_df = encode_pieces(docs, load_model(spark), verify=True)
    return encoded_df.withColumn(
        "n_tokens", coalesce(array_size("token_ids"), lit(0)).cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

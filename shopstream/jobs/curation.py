"""Jobs that build typed, enriched and labelled tables for analysts. Each run overwrites its outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from shopstream.functions.clock import utc_date
from shopstream.operators import popularity, quality, spam
from shopstream.schemas import EVENTS, IPS, ITEMS, REVIEWS, VIEWS, Source
from shopstream.sinks.catalog import replace_table
from shopstream.sinks.files import partitioned_writer
from shopstream.sources.datasets import read_dataset


def curate_views(
    spark: SparkSession, views: str, items: str, accepted: str, quarantine: str
) -> DataFrame:
    """Write valid views to a typed table partitioned by event date, and quarantine the rest.

    Returns the typed rows from both outputs, with a null `reject_reason` for accepted rows.
    """
    typed_df = quality.typed_views(
        read_dataset(spark, views, VIEWS), read_dataset(spark, items, ITEMS)
    )
    return _write_accepted_and_quarantined(typed_df, accepted, quarantine)


def curate_reviews(
    spark: SparkSession, reviews: str, accepted: str, quarantine: str
) -> DataFrame:
    """Write valid reviews to a typed table partitioned by event date, and quarantine the rest.

    Returns the typed rows from both outputs, with a null `reject_reason` for accepted rows.
    """
    return _write_accepted_and_quarantined(
        quality.typed_reviews(read_dataset(spark, reviews, REVIEWS)),
        accepted,
        quarantine,
    )


def repair_times(
    spark: SparkSession,
    source: Source,
    events: str,
    max_days: int = quality.MAX_TIME_DRIFT_DAYS,
) -> DataFrame:
    """Return the `views` or `reviews` with non-standard timestamps, converted to the standard format.

    Epoch milliseconds, ISO 8601 and decimal commas are repaired if the result is within `max_days` of arrival.
    """
    return quality.repair_timestamps(
        read_dataset(spark, events, EVENTS[source]), max_days
    )


def enrich_views(
    spark: SparkSession, views: str, blocked: str, items: str, table: str, path: str
) -> None:
    """Enrich clean views with item title and category, and write them to a catalog table."""
    enriched_df = popularity.enriched_views(
        read_dataset(spark, views, VIEWS),
        read_dataset(spark, blocked, IPS),
        read_dataset(spark, items, ITEMS),
    )
    replace_table(enriched_df, table, path)


def label_spam(
    spark: SparkSession,
    reviews: str,
    table: str,
    path: str,
    phrases: Sequence[str] = spam.SPAM_PHRASES,
    patterns: Sequence[str] = (spam.EMAIL_PATTERN,),
) -> None:
    """Label every review as spam or ham and write the result to a catalog table.

    A review is spam if its text duplicates another review's, contains one of `phrases` (case-insensitive),
    or contains a match for one of the regular expressions in `patterns`.
    """
    labelled_df = spam.label_reviews(
        read_dataset(spark, reviews, REVIEWS), spam.SpamRules(phrases, patterns)
    )
    replace_table(labelled_df, table, path)


def _write_accepted_and_quarantined(
    typed_df: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    valid_df = typed_df.filter(isnull("reject_reason")).drop("raw", "reject_reason")
    accepted_df = valid_df.withColumn("event_date", utc_date("event_time"))
    partitioned_writer(accepted_df, ["event_date"]).mode("overwrite").parquet(
        accepted_path
    )
    typed_df.dropna(subset="reject_reason").hint("rebalance").write.mode(
        "overwrite"
    ).parquet(quarantine_path)

    schema = typed_df.drop("raw").schema
    reader = typed_df.sparkSession.read.schema(schema)
    return (
        reader.parquet(accepted_path)
        .select(*schema.names)
        .unionByName(reader.parquet(quarantine_path))
    )

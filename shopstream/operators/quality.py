"""Data quality for landed events: type casting, quarantine, deduplication, field validation and lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    replace,
    struct,
    trim,
    when,
    xxhash64,
)

from shopstream.functions import clock, fields
from shopstream.functions.clock import (
    ALLOWED_DELAY_SECONDS,
    MICROS_PER_SECOND,
    SECONDS_PER,
    utc_date,
)
from shopstream.functions.text import has_content, is_blank
from shopstream.operators.events import union_with_source, with_event_time
from shopstream.operators.joins import join_group_aggregates, lookup_join
from shopstream.operators.ordering import exact_percentiles
from shopstream.scratch import materialize

DELAY_PERCENTILES = (50, 95, 99)

# A repaired timestamp further than this from the arrival time is treated as misparsed.
MAX_TIME_DRIFT_DAYS = 7

_FIELD_VALIDATORS = {
    "item_id": fields.is_item_number,
    "date_timestamp": clock.is_epoch_text,
    "device_type": fields.is_known_device,
    "ip": fields.is_ipv4,
    "stars": fields.is_rating,
}


def typed_views(views: DataFrame, items: DataFrame) -> DataFrame:
    """Parse every view into typed columns, adding its first `reject_reason`, if any, and its `raw` fields."""
    typed = views.select(
        fields.parse_item_id().alias("item_id"),
        clock.event_time().alias("event_time"),
        "device_type",
        "ip",
        "arrived_at",
        struct(*views.columns).alias("raw"),
    )
    reason = (
        when(isnull("event_time"), "bad_time")
        .when(isnull("item_id"), "bad_item")
        .when(isnull("is_known"), "unknown_item")
        .when(is_blank("ip"), "no_ip")
    )
    known_items = items.select("item_id", lit(True).alias("is_known"))
    return (
        lookup_join(typed, known_items, "item_id", "left")
        .withColumn("reject_reason", reason)
        .drop("is_known")
    )


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Parse every review into typed columns with single-line text, its first `reject_reason` and `raw` fields."""
    typed = reviews.select(
        fields.parse_item_id().alias("item_id"),
        clock.event_time().alias("event_time"),
        "device_type",
        "ip",
        "review_title",
        replace("review_text", lit("\n")).alias("review_text"),
        fields.parse_rating().alias("stars"),
        struct(*reviews.columns).alias("raw"),
    )
    reason = (
        when(isnull("event_time"), "bad_time")
        .when(isnull("item_id"), "bad_item")
        .when(isnull("stars"), "bad_stars")
    )
    return typed.withColumns({"has_content": has_content(), "reject_reason": reason})


def repair_timestamps(
    events: DataFrame, max_days: int = MAX_TIME_DRIFT_DAYS
) -> DataFrame:
    """Return events whose timestamp parses only with a fallback `time_format`, rewritten as an epoch string.

    A parsed timestamp is accepted if it is within `max_days` of the event's arrival. The raw client
    value is preserved as `original_time`.
    """
    raw_time = col("date_timestamp")
    parse_exprs = clock.parse_fallback_formats(raw_time)
    malformed = events.filter(~clock.is_epoch_text(raw_time))
    parsed = malformed.withColumns(parse_exprs).unpivot(
        events.columns, list(parse_exprs), "time_format", "reading"
    )
    valid = parsed.filter(
        F.abs(clock.delay_micros("reading"))
        <= max_days * SECONDS_PER["day"] * MICROS_PER_SECOND
    )
    repairs = {
        "date_timestamp": clock.timestamp_to_epoch("reading"),
        "original_time": raw_time,
    }
    return valid.withColumns(repairs).drop("reading")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event. Events have no ID, so the key is every column except `arrived_at`."""
    return events.groupBy(*events.drop("arrived_at").columns).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        count("*").alias("copy_count"),
    )


def flag_duplicate_files(file_metadata: DataFrame) -> DataFrame:
    """Add `copy_of` to the output of `describe_log_files`, naming the earliest identical file for each duplicate.

    Landing does not skip duplicate files, so their events are counted twice. Files with no events are not flagged.
    """
    files = materialize(file_metadata)
    first_file = F.min(struct("arrived_at", "file_name"))["file_name"].alias("original")
    groups = (
        files.groupBy("digest")
        .agg(first_file, count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_duplicate = (col("event_count") > 0) & (col("original") != col("file_name"))
    joined = join_group_aggregates(files, groups, "digest", size="copies", how="left")
    return joined.select(
        *files.drop("digest").columns,
        when(is_duplicate, col("original")).alias("copy_of"),
    )


def field_quality(views: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count null, blank, valid and malformed values per source, arrival date and field."""
    return union_with_source(_field_quality(views), _field_quality(reviews))


def _field_quality(events: DataFrame) -> DataFrame:
    field_metrics = [
        struct(
            lit(name).alias("field_name"),
            count_if(isnull(name)).alias("null_count"),
            count_if(trim(name) == "").alias("blank_count"),
            count_if(is_valid(name)).alias("valid_count"),
        )
        for name, is_valid in _FIELD_VALIDATORS.items()
        if name in events.columns
    ]
    daily = events.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        array(*field_metrics).alias("tallies"), count("*").alias("total")
    )
    malformed_count = (
        col("total") - col("null_count") - col("blank_count") - col("valid_count")
    )
    per_field = daily.select("arrival_date", inline("tallies"), "total")
    return per_field.withColumn("malformed_count", malformed_count).drop("total")


def delay_profile(views: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return early and late event counts and exact delay percentiles per source and arrival date."""
    keys = ["source", "arrival_date"]
    delay = col("delay")
    delay_exprs = {
        "arrival_date": utc_date("arrived_at"),
        "delay": clock.delay_micros("event_time"),
    }
    delays = materialize(
        with_event_time(union_with_source(views, reviews))
        .withColumns(delay_exprs)
        .select(*keys, "delay")
    )
    counts = delays.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_if(delay < 0).alias("early_count"),
        count_if(delay > ALLOWED_DELAY_SECONDS * MICROS_PER_SECOND).alias("late_count"),
        (F.max(delay) / MICROS_PER_SECOND).alias("max_seconds"),
    )
    pivot_exprs = {
        f"p{percent}_seconds": when(col("percent") == percent, delay)
        for percent in DELAY_PERCENTILES
    }
    percentiles = exact_percentiles(delays, keys, "delay", DELAY_PERCENTILES)
    pivoted = percentiles.groupBy(*keys).agg(
        *(
            (F.max(micros) / MICROS_PER_SECOND).alias(name)
            for name, micros in pivot_exprs.items()
        )
    )
    profile = counts.join(pivoted, keys)
    return profile.select(
        *keys, "row_count", "early_count", "late_count", *pivot_exprs, "max_seconds"
    )


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return source and target row counts per group of `keys`, and whether their checksums match.

    The checksum is an order-independent sum of row hashes, so only per-group counts and sums are shuffled.
    """
    sign = col("sign")
    hashed = _signed_hashes(source, target)
    return hashed.groupBy(*keys).agg(
        count_if(sign > 0).alias("original_rows"),
        count_if(sign < 0).alias("copied_rows"),
        (F.sum(col("row_hash").cast("decimal(28,0)") * sign) == 0).alias(
            "is_identical"
        ),
    )


def find_groups_with_extra_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the groups of `keys` in which any row occurs more often in `target` than in `source`."""
    count_diffs = (
        _signed_hashes(source, target)
        .groupBy(*keys, "row_hash")
        .agg(F.sum("sign").alias("balance"))
    )
    return count_diffs.filter(col("balance") < 0).select(*keys).distinct()


def _signed_hashes(source: DataFrame, target: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*source.columns, *map(isnull, source.columns))
    combined = source.withColumn("sign", lit(1)).unionByName(
        target.withColumn("sign", lit(-1))
    )
    return combined.withColumn("row_hash", row_hash)


def reconcile_filter_counts(
    events: DataFrame, filtered_events: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Count input rows, dropped rows by reason, and output rows per source and arrival date.

    `events` and `filtered_events` must have a `source` column. `is_new` in `blocked` flags newly detected IPs.
    """
    keys = ["source", utc_date("arrived_at").alias("arrival_date")]
    flagged = lookup_join(
        events.select("source", "ip", "arrived_at"),
        blocked.select("ip", "is_new"),
        "ip",
        "left",
    )
    input_counts = flagged.groupBy(*keys).agg(
        count("*").alias("rows_read"),
        count_if(isnull("ip")).alias("no_ip"),
        count_if(~col("is_new")).alias("already_blocked"),
        count_if("is_new").alias("newly_blocked"),
    )
    output_counts = filtered_events.groupBy(*keys).agg(count("*").alias("rows_kept"))
    return input_counts.join(output_counts, ["source", "arrival_date"], "left").fillna(
        0, ["rows_kept"]
    )

"""Decode and deduplicate view events that a producer sends as JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from shopstream.functions import strict_json
from shopstream.functions.clock import iso_to_timestamp
from shopstream.functions.fields import parse_item_id

_PAYLOAD_KEYS = ("item_id", "ts", "device_type", "ip")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace each `payload` with typed view event columns and a `status` of `ok`, `bad_ts` or `bad_json`.

    Only top-level keys with string values are read. Supports batch and streaming input.
    """
    payload = col("payload")
    envelope_cols = messages.drop("payload").columns
    parsed = messages.withColumn(
        "members",
        when(
            strict_json.is_object(payload), strict_json.members(payload, _PAYLOAD_KEYS)
        ),
    )
    flattened = parsed.select(
        *envelope_cols,
        col("members").isNull().alias("unreadable"),
        *[strict_json.as_string(f"members.{key}").alias(key) for key in _PAYLOAD_KEYS],
    ).withColumn("event_time", iso_to_timestamp(col("ts")))
    status = (
        when(col("unreadable"), "bad_json")
        .when(isnull("event_time"), "bad_ts")
        .otherwise("ok")
    )
    return flattened.select(
        *envelope_cols,
        parse_item_id().alias("item_id"),
        "event_time",
        "device_type",
        "ip",
        status.alias("status"),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages, assuming that deliveries with the same `message_id` have the same payload."""
    return messages.select("message_id", "payload").distinct()

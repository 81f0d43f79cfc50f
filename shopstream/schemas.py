"""Explicit schemas for the shop's data. No reader uses schema inference."""

from typing import Literal

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Source = Literal["views", "reviews"]

# Event fields, in the order they appear in log lines.
VIEW_FIELDS = ("item_id", "date_timestamp", "device_type", "ip")
REVIEW_FIELDS = (*VIEW_FIELDS, "review_title", "review_text", "stars")
EVENT_FIELDS = {"views": VIEW_FIELDS, "reviews": REVIEW_FIELDS}

# Maps field names to log header names where the two differ.
LOG_HEADINGS = {"date_timestamp": "timestamp"}

ITEM_TEXT_FIELDS = ("title", "description", "category")
ITEM_FIELDS = ("item_id", *ITEM_TEXT_FIELDS)

# The item table pads titles and categories with spaces to this many characters.
ITEM_NAME_WIDTH = 50


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_ARRIVED_AT = StructField("arrived_at", TimestampType())

VIEWS = StructType([*_string_fields(*VIEW_FIELDS), _ARRIVED_AT])
REVIEWS = StructType([*_string_fields(*REVIEW_FIELDS), _ARRIVED_AT])
EVENTS = {"views": VIEWS, "reviews": REVIEWS}

TEXT_FILES = StructType(_string_fields("file_name", "file_text"))
LOG_FILES = StructType(
    [*_string_fields("file_name"), _ARRIVED_AT, *_string_fields("file_text")]
)
MESSAGES = StructType(
    [StructField("message_id", LongType()), _ARRIVED_AT, *_string_fields("payload")]
)

ITEMS = StructType(
    [StructField("item_id", LongType()), *_string_fields(*ITEM_TEXT_FIELDS)]
)
ITEM_LIST = StructType(_string_fields(*ITEM_FIELDS))
IPS = StructType(_string_fields("ip"))
RATINGS = StructType(
    [StructField("item_id", LongType()), StructField("stars", IntegerType())]
)
SPAM_LABELS = StructType(
    [
        StructField("label_id", LongType()),
        *_string_fields("review_title", "review_text"),
        StructField("is_spam", BooleanType()),
    ]
)

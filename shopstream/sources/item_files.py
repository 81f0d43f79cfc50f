"""Parsers for item lists (unquoted CSV) and item exports (concatenated JSON objects)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnull,
    length,
    posexplode,
    rtrim,
    size,
    split,
    transform,
    when,
)

from shopstream.functions import strict_json
from shopstream.schemas import ITEM_FIELDS, ITEM_NAME_WIDTH
from shopstream.sources.logs import body_lines


def parse_item_lists(files: DataFrame) -> DataFrame:
    """Parse item CSV files into one row per non-empty data line, setting `reject_reason` on invalid rows.

    Source IDs are dropped because the item table generates its own.
    """
    lines = body_lines(files, "file_name")
    items = lines.withColumn("values", split("line", ",")).select(
        "file_name",
        "line_no",
        "line",
        rtrim(get("values", 1)).alias("title"),
        get("values", 2).alias("description"),
        rtrim(get("values", 3)).alias("category"),
    )
    reject_reason = (
        when(isnull("category"), "too_few_fields")
        .when(length("title") > ITEM_NAME_WIDTH, "title_too_long")
        .when(length("category") > ITEM_NAME_WIDTH, "category_too_long")
    )
    return items.withColumn("reject_reason", reject_reason)


def parse_item_exports(files: DataFrame) -> DataFrame:
    """Parse one item per JSON object, numbered within its file, stopping at each file's first invalid object."""
    objects = _scan_exports(files).select(
        "file_name",
        posexplode(F.slice("pieces", 1, col("object_count"))).alias(
            "position", "object"
        ),
    )
    return objects.withColumn(
        "members", strict_json.members("object", ITEM_FIELDS)
    ).select(
        "file_name",
        (col("position") + 1).alias("object_no"),
        strict_json.as_integer("members.item_id").alias("item_id"),
        rtrim(strict_json.as_string("members.title")).alias("title"),
        strict_json.as_string("members.description").alias("description"),
        rtrim(strict_json.as_string("members.category")).alias("category"),
    )


def find_corrupt_item_exports(files: DataFrame) -> DataFrame:
    """Return the corrupt export files, each with the number of valid objects before its first parse error."""
    return (
        _scan_exports(files)
        .filter(col("first_damaged") > 0)
        .select("file_name", "object_count")
    )


def _scan_exports(files: DataFrame) -> DataFrame:
    """Return each file's `pieces`, the 1-based position of the first corrupt one (0 if none) and `object_count`."""
    split_df = files.select(
        "file_name", strict_json.split_objects("file_text").alias("pieces")
    )
    validity_flags = transform("pieces", strict_json.is_object)
    validated_df = split_df.withColumn(
        "first_damaged", array_position(validity_flags, False).cast("int")
    )
    first_corrupt_pos = col("first_damaged")
    object_count = (
        when(first_corrupt_pos == 0, size("pieces"))
        .when(
            strict_json.starts_with_object(get("pieces", first_corrupt_pos - 1)),
            first_corrupt_pos,
        )
        .otherwise(first_corrupt_pos - 1)
    )
    return validated_df.withColumn("object_count", object_count)

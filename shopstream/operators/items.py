"""Normalization, validation and change detection for the item table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    nullif,
    rpad,
    rtrim,
    struct,
    when,
    xxhash64,
)

from shopstream.operators.events import clean, with_parsed_item_id
from shopstream.operators.joins import lookup_join
from shopstream.operators.ordering import number_rows
from shopstream.schemas import ITEM_NAME_WIDTH, ITEM_TEXT_FIELDS


def trim_padding(items: DataFrame) -> DataFrame:
    """Strip trailing spaces from the fixed-width `title` and `category` columns."""
    return items.withColumns(
        {name: rtrim(name) for name in ("title", "category") if name in items.columns}
    )


def catalog_views(
    views: DataFrame,
    blocked: DataFrame,
    items: DataFrame,
    *columns: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return cleaned views of catalog items, with a numeric `item_id` and the item's trimmed `columns`.

    Both joins detect hot keys from the raw views or from `like`, so neither join runs twice; see `lookup_join`.
    """
    skew_reference = with_parsed_item_id(views if like is None else like)
    clean_views = clean(with_parsed_item_id(views), blocked, like=skew_reference)
    return lookup_join(
        clean_views,
        trim_padding(items.select("item_id", *columns)),
        "item_id",
        like=skew_reference,
    )


def with_serial_ids(lines: DataFrame, last_id: int = 0) -> DataFrame:
    """Convert parsed list lines to padded items with sequential IDs after `last_id`, ordered by file name and line."""
    sort_columns = ["file_name", "line_no"]
    numbered = number_rows(
        lines.select(*sort_columns, *ITEM_TEXT_FIELDS), sort_columns, "position"
    )
    return numbered.select(
        (col("position") + last_id).alias("item_id"),
        rpad("title", ITEM_NAME_WIDTH, " ").alias("title"),
        "description",
        rpad("category", ITEM_NAME_WIDTH, " ").alias("category"),
    )


def validate(items: DataFrame) -> None:
    """Raise `ValueError` if an `item_id` is duplicated or an item has a null ID, title or category."""
    is_incomplete = isnull("item_id") | isnull("title") | isnull("category")
    per_id = items.groupBy("item_id").agg(
        ((count("*") > 1) | bool_or(is_incomplete)).alias("is_broken")
    )
    invalid_item = per_id.filter("is_broken").first()
    if invalid_item is not None:
        raise ValueError(
            f"item {invalid_item.item_id} is repeated or lacks its id, title or category"
        )


def with_placeholders(items: DataFrame) -> DataFrame:
    """Format items as strings for the published list, with placeholders for null or empty titles and descriptions."""
    item_id = col("item_id").cast("string")

    def fill_missing(name: str, prefix: str) -> Column:
        return coalesce(nullif(col(name), lit("")), concat(lit(prefix), item_id)).alias(
            name
        )

    return trim_padding(items).select(
        item_id.alias("item_id"),
        fill_missing("title", "item #"),
        fill_missing("description", "description of item "),
        "category",
    )


def shuffle_ids(items: DataFrame, seed: int) -> DataFrame:
    """Assign each `item_id` a position in a pseudorandom order that depends only on the IDs and the seed."""
    return number_rows(
        items.select("item_id"),
        [xxhash64(lit(seed), "item_id"), "item_id"],
        "shuffle_position",
    )


def deduplicate_export(exported: DataFrame) -> DataFrame:
    """Deduplicate an export by `item_id`, keeping the last record by file name and position."""
    last_record = F.max(struct("file_name", "object_no", *ITEM_TEXT_FIELDS)).alias(
        "last"
    )
    per_item = exported.dropna(subset="item_id").groupBy("item_id").agg(last_record)
    return per_item.select(
        "item_id", *(col("last")[name].alias(name) for name in ITEM_TEXT_FIELDS)
    )


def compute_changes(snapshot: DataFrame, items: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes needed to sync an unpadded `snapshot` with the item table."""
    old = snapshot.select("item_id", struct(*ITEM_TEXT_FIELDS).alias("old"))
    new = trim_padding(items).select("item_id", struct(*ITEM_TEXT_FIELDS).alias("new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed = old.join(new, "item_id", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changed.select(
        "item_id",
        change_type.alias("change_type"),
        "new.*",
        col("old.category").alias("old_category"),
    )

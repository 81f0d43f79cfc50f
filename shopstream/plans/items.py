"""Plans for loading, exporting, publishing and syncing the item table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from shopstream.jobs import items
from shopstream.operators.items import shuffle_ids
from shopstream.plans import sql_parts as sql
from shopstream.plans.workspace import Workspace
from shopstream.schemas import ITEMS
from shopstream.sinks.item_table import item_table
from shopstream.sources.shop import Shop


def load_item_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a new item table with sequential IDs and return its contents."""
    workspace = Workspace(spark, data_dir)
    csv_location = workspace.location("item_csv_files")
    table_name = workspace.table("item")
    items.load_items(
        spark,
        csv_location,
        table_name,
        rejected=workspace.path("rejected"),
        path=workspace.path("item"),
    )
    return item_table(spark, table_name).read()


LOAD_ITEM_CSV_SQL = """
WITH lines AS (
    SELECT file_name, unnest(body) AS line, generate_subscripts(body, 1) AS line_no
    FROM (SELECT file_name, string_split(file_text, chr(10))[2:] AS body FROM item_csv_files)
), parsed AS (SELECT *, string_split(line, ',') AS fields FROM lines)
SELECT row_number() OVER (ORDER BY file_name, line_no) AS item_id,
       rpad(fields[2], 50, ' ') AS title, fields[3] AS description, rpad(fields[4], 50, ' ') AS category
FROM parsed WHERE length(rtrim(fields[2], ' ')) <= 50 AND length(rtrim(fields[4], ' ')) <= 50
"""


def export_item_table_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the item table as JSON Lines and return each line with its parsed fields."""
    workspace = Workspace(spark, data_dir)
    items.export_items(
        spark, workspace.cataloged("item_catalog"), workspace.path("export")
    )
    lines_df = spark.read.text(workspace.path("export")).toDF("record_json")
    return lines_df.withColumn("item", from_json("record_json", ITEMS)).select(
        "item.*", "record_json"
    )


def publish_item_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the item list as CSV, then rerun without forcing an overwrite and return the existing output."""
    workspace = Workspace(spark, data_dir)
    items.publish_item_list(
        spark, workspace.location("item_catalog"), workspace.path("list")
    )
    return items.publish_item_list(
        spark, workspace.location("item_catalog"), workspace.path("list")
    )


PUBLISH_ITEM_CSV_SQL = f"""
WITH {sql.ITEMS}, filled AS (
    SELECT item::VARCHAR AS item_id, coalesce(nullif(title, ''), 'item #' || item) AS title,
           coalesce(nullif(description, ''), 'description of item ' || item) AS description, category
    FROM items)
SELECT regexp_replace(COLUMNS(*), '[,\\n\\r]', ' ', 'g') FROM filled
"""


def read_item_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all items from export files containing concatenated JSON objects."""
    workspace = Workspace(spark, data_dir)
    return items.recover_item_export(
        spark, workspace.location("item_export_files"), workspace.path("damaged_files")
    )


def sync_item_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the older export with the item table and return the changes."""
    workspace = Workspace(spark, data_dir)
    return items.sync_items(
        spark,
        workspace.location("item_catalog"),
        workspace.path("copy"),
        workspace.location("item_export_files"),
    )


def shuffle_item_ids(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return each item ID with its position in a reproducible random order."""
    return shuffle_ids(Shop(spark, data_dir).items, seed)

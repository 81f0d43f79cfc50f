"""Jobs that load, export and replicate the item table.

Jobs that take `table` and `jdbc_url` access the table over JDBC, or through the catalog if no URL is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from shopstream.filesystem import FileSystem
from shopstream.operators import items
from shopstream.schemas import ITEM_LIST, ITEMS, TEXT_FILES
from shopstream.scratch import materialize
from shopstream.sinks.files import read_unquoted_csv, write_json, write_unquoted_csv
from shopstream.sinks.item_table import item_table
from shopstream.sinks.versioned import KeyedTable
from shopstream.sources.datasets import read_dataset
from shopstream.sources.item_files import (
    find_corrupt_item_exports,
    parse_item_exports,
    parse_item_lists,
)


def load_items(
    spark: SparkSession,
    files: str,
    table: str,
    rejected: str,
    path: str | None = None,
    jdbc_url: str | None = None,
) -> None:
    """Incrementally load new item CSV files, assigning the next serial IDs to their items.

    A catalog table stores its data under `path`. `rejected` is overwritten with the lines from all `files`
    that violate the table's constraints, along with the reject reason.
    """
    target = item_table(spark, table, path, jdbc_url)
    target.create_if_absent()
    input_files = read_dataset(spark, files, TEXT_FILES)
    loaded_files = target.loaded_files()
    new_files, old_files = (
        input_files.join(loaded_files, "file_name", how)
        for how in ("left_anti", "left_semi")
    )
    rejected_line = when(isnotnull("reject_reason"), col("line"))
    new_lines = materialize(
        parse_item_lists(new_files).withColumn("line", rejected_line)
    )
    rejected_df = new_lines.unionByName(parse_item_lists(old_files)).dropna(
        subset="reject_reason"
    )
    write_json(
        rejected_df.select("file_name", "line_no", "line", "reject_reason").write,
        rejected,
        "overwrite",
    )

    if new_files.isEmpty():
        return
    existing_items = target.read()
    last_id = existing_items.agg(F.max("item_id")).first()[0] or 0
    new_items = items.with_serial_ids(
        new_lines.filter(isnull("reject_reason")), last_id
    )
    items.validate(existing_items.unionByName(new_items))
    target.add(new_items, new_files.select("file_name"))


def export_items(
    spark: SparkSession, table: str, output: str, jdbc_url: str | None = None
) -> None:
    """Overwrite `output` with the item table as JSON Lines, including null fields."""
    items_df = item_table(spark, table, jdbc_url=jdbc_url).read()
    write_json(items_df.write.option("ignoreNullFields", "false"), output, "overwrite")


def shuffle_items(
    spark: SparkSession, table: str, seed: int, jdbc_url: str | None = None
) -> DataFrame:
    """Return each item ID with its position in a random permutation determined by `seed`."""
    return items.shuffle_ids(item_table(spark, table, jdbc_url=jdbc_url).read(), seed)


def publish_item_list(
    spark: SparkSession, catalog: str, target: str, force: bool = False
) -> DataFrame:
    """Write the items as CSV with a header unless `target` already has a list, and return its contents."""
    file_names = FileSystem(spark, target).names_in(target)
    has_incomplete_write = "_temporary" in file_names
    if force or not file_names or has_incomplete_write:
        write_unquoted_csv(
            items.with_placeholders(read_dataset(spark, catalog, ITEMS)), target
        )
    return read_unquoted_csv(spark, target, ITEM_LIST)


def recover_item_export(
    spark: SparkSession, files: str, corruption_report: str
) -> DataFrame:
    """Parse items from export files of concatenated JSON objects, and report files with a corrupt tail."""
    exports = read_dataset(spark, files, TEXT_FILES)
    write_json(find_corrupt_item_exports(exports).write, corruption_report, "overwrite")
    return parse_item_exports(exports)


def sync_items(
    spark: SparkSession, catalog: str, replica: str, first_export: str | None = None
) -> DataFrame:
    """Merge the item table's changes into `replica` and return those changes.

    A new replica is bootstrapped from the `first_export` files if given, and otherwise starts empty.
    """
    target = KeyedTable(spark, replica, ITEMS.toDDL(), ["item_id"])
    if first_export and target.latest().number == 0:
        target.upsert(
            items.deduplicate_export(
                parse_item_exports(read_dataset(spark, first_export, TEXT_FILES))
            )
        )

    source_df = read_dataset(spark, catalog, ITEMS)
    changes = materialize(items.compute_changes(target.read(), source_df))
    if not changes.isEmpty():
        target.upsert(changes, delete_if=col("change_type") == "delete")
        if not items.compute_changes(target.read(), source_df).isEmpty():
            raise RuntimeError(
                f"the copy under {replica} still differs from the item table; has that changed meanwhile?"
            )
    return changes

"""External tables that expose job output files to SQL users."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstream.filesystem import FileSystem


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    file_format: str,
    partition_cols: Sequence[str] = (),
) -> None:
    """Register the files under `path` as the external table `name`, unless that table exists."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING {file_format} {partition_clause} LOCATION :path",
        args={"name": name, "path": FileSystem(spark, path).qualified(path)},
    )
    spark.catalog.refreshTable(name)


def relocate_table(spark: SparkSession, name: str, path: str) -> None:
    """Atomically set an external table's location to `path`. No files are moved."""
    sql_args = {"name": name, "path": FileSystem(spark, path).qualified(path)}
    spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", args=sql_args)


def add_partitions(
    spark: SparkSession,
    name: str,
    partition_cols: Sequence[str],
    folders: Mapping[tuple[int, ...], str],
) -> None:
    """Add missing partitions to an external table. `folders` maps values of `partition_cols` to their locations."""
    clauses = []
    for values, folder in folders.items():
        spec = ", ".join(
            f"{column} = {value:d}"
            for column, value in zip(partition_cols, values, strict=True)
        )
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        clauses.append(f"PARTITION ({spec}) LOCATION '{location}'")
    if clauses:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(clauses)}",
            args={"name": name},
        )


def replace_table(df: DataFrame, name: str, path: str) -> None:
    """Create or overwrite the external Parquet table `name` with `df`."""
    location = FileSystem(df.sparkSession, path).qualified(path)
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=location)

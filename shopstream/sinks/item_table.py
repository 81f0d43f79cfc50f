"""The item table, stored in the Spark catalog or in a relational database.

Both backends record the source files in the same commit that publishes the new items, so a
load is atomic and is never applied twice.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim
from pyspark.sql.types import IntegerType, StructField, StructType

from shopstream.filesystem import FileSystem
from shopstream.schemas import ITEM_FIELDS, ITEM_NAME_WIDTH, ITEMS
from shopstream.sinks.catalog import register_table, relocate_table
from shopstream.sinks.files import read_parquet_folders

# Maximum number of tasks that read from or write to the database concurrently.
MAX_CONNECTIONS = 16

_MANIFEST_FOLDER = "_loaded/files"
_LOAD_COLUMN = "load_no"


class CatalogItemTable:
    """An external Parquet table partitioned by load, so that each load writes only its own items.

    The latest load's folder also holds a manifest of all files loaded so far. An unpartitioned table created
    elsewhere is fully rewritten instead, and its location is then set to that folder.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        self._spark = spark
        self._name = name
        self._path = path

    def create_if_absent(self) -> None:
        if not self._spark.catalog.tableExists(self._name):
            location = self._new_location()
            FileSystem(self._spark, location).make_folder(location)
            schema = StructType([*ITEMS, StructField(_LOAD_COLUMN, IntegerType())])
            register_table(
                self._spark, self._name, location, schema, "parquet", [_LOAD_COLUMN]
            )

    def read(self) -> DataFrame:
        return self._spark.table(self._name).select(*ITEM_FIELDS)

    def loaded_files(self) -> DataFrame:
        partition_clause = (
            f"PARTITION ({_LOAD_COLUMN} = {last_load:d})"
            if (last_load := self._last_load())
            else ""
        )
        details = self._sql(
            f"DESCRIBE TABLE EXTENDED IDENTIFIER(:name) {partition_clause}"
        )
        manifest_path = f"{details.filter(col('col_name') == 'Location').first().data_type}/{_MANIFEST_FOLDER}"
        folders = (
            [manifest_path]
            if FileSystem(self._spark, manifest_path).exists(manifest_path)
            else []
        )
        return read_parquet_folders(self._spark, folders, "file_name string")

    def add(self, items: DataFrame, files: DataFrame) -> None:
        location = self._new_location()
        last_load = self._last_load()
        (self.read().unionByName(items) if last_load is None else items).write.parquet(
            location
        )
        self.loaded_files().unionByName(files).write.parquet(
            f"{location}/{_MANIFEST_FOLDER}"
        )
        if last_load is None:
            relocate_table(self._spark, self._name, location)
        else:
            # This fails if a concurrent load has already used the same load number.
            statement = f"ALTER TABLE IDENTIFIER(:name) ADD PARTITION ({_LOAD_COLUMN} = {last_load + 1:d}) LOCATION :path"
            self._sql(
                statement, path=FileSystem(self._spark, location).qualified(location)
            )

    def _last_load(self) -> int | None:
        """Return the latest load number: 0 before the first load, or None if the table is not partitioned by load."""
        if _LOAD_COLUMN not in self._spark.table(self._name).columns:
            return None
        partitions = self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        return max(
            (int(row.partition.rpartition("=")[2]) for row in partitions), default=0
        )

    def _sql(self, statement: str, **sql_args: str) -> DataFrame:
        return self._spark.sql(statement, args={"name": self._name, **sql_args})

    def _new_location(self) -> str:
        if self._path is None:
            raise ValueError(
                f"a path is needed to write the catalog table {self._name}"
            )
        return f"{self._path}/{uuid.uuid4().hex}"


class DatabaseItemTable:
    """A JDBC-backed table. Executors write to staging tables, whose rows are then inserted in one transaction."""

    def __init__(self, spark: SparkSession, name: str, url: str):
        self._spark = spark
        self._name = name
        self._ledger = f"{name}_loaded_files"
        self._url = url

    def create_if_absent(self) -> None:
        text_type = (
            "CLOB" if self._url.startswith(("jdbc:derby:", "jdbc:db2:")) else "TEXT"
        )
        name_type = f"CHAR({ITEM_NAME_WIDTH}) NOT NULL"
        definitions = {
            self._name: f"item_id BIGINT PRIMARY KEY, title {name_type}, description {text_type}, category {name_type}",
            self._ledger: "file_name VARCHAR(2000) PRIMARY KEY",
        }
        missing_tables = {
            table: columns
            for table, columns in definitions.items()
            if not self._exists(table)
        }
        self._execute(
            *(
                f"CREATE TABLE {table} ({columns})"
                for table, columns in missing_tables.items()
            )
        )

    def read(self) -> DataFrame:
        """Read the table over parallel connections, range-partitioned by `item_id`."""
        bounds_query = f"(SELECT MIN(item_id) AS lowest, MAX(item_id) AS highest FROM {self._name}) bounds"
        lower_bound, upper_bound = self._spark.read.jdbc(
            self._url, bounds_query
        ).first()
        df = self._spark.read.option("fetchsize", 10_000).jdbc(
            self._url,
            self._name,
            "item_id",
            lower_bound or 0,
            upper_bound or 0,
            MAX_CONNECTIONS,
        )
        return df.select(
            *(col(field.name).cast(field.dataType).alias(field.name) for field in ITEMS)
        )

    def loaded_files(self) -> DataFrame:
        return (
            self._spark.read.option("fetchsize", 10_000)
            .jdbc(self._url, self._ledger)
            .toDF("file_name")
        )

    def add(self, items: DataFrame, files: DataFrame) -> None:
        trimmed_items = items.withColumns(
            {"title": rtrim("title"), "category": rtrim("category")}
        )
        name_types = (
            f"title VARCHAR({ITEM_NAME_WIDTH}), category VARCHAR({ITEM_NAME_WIDTH})"
        )
        with (
            self._staged(
                trimmed_items.select(*ITEM_FIELDS), name_types
            ) as items_staging_table,
            self._staged(files, "file_name VARCHAR(2000)") as files_staging_table,
        ):
            self._execute(
                f"INSERT INTO {self._ledger} (file_name) SELECT * FROM {files_staging_table}",
                f"INSERT INTO {self._name} ({', '.join(ITEM_FIELDS)}) SELECT * FROM {items_staging_table}",
            )

    @contextmanager
    def _staged(self, df: DataFrame, column_types: str) -> Iterator[str]:
        table = f"{self._name}_stage_{uuid.uuid4().hex[:12]}"
        writer = df.write.options(
            createTableColumnTypes=column_types, numPartitions=MAX_CONNECTIONS
        )
        try:
            writer.jdbc(self._url, table)
            yield table
        finally:
            if self._exists(table):
                self._execute(f"DROP TABLE {table}")

    def _connect(self) -> JavaObject:
        return self._spark._jvm.java.sql.DriverManager.getConnection(self._url)

    def _exists(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            schema, _, name = identifier.rpartition(".")
            with closing(
                metadata.getTables(None, schema or connection.getSchema(), name, None)
            ) as tables:
                return tables.next()

    def _execute(self, *statements: str) -> None:
        """Run the statements as one transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for statement in statements:
                        jdbc_statement.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def item_table(
    spark: SparkSession, name: str, path: str | None = None, jdbc_url: str | None = None
) -> CatalogItemTable | DatabaseItemTable:
    """Return the item table `name`, backed by the database at `jdbc_url` if given, otherwise by the catalog."""
    return (
        DatabaseItemTable(spark, name, jdbc_url)
        if jdbc_url
        else CatalogItemTable(spark, name, path)
    )

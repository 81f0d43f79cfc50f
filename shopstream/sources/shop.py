"""Access to the shop's raw tables, stored as `<table>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shopstream import schemas

TABLE_SCHEMAS = {
    "item_views": schemas.VIEWS,
    "item_reviews": schemas.REVIEWS,
    "view_log_files": schemas.LOG_FILES,
    "review_log_files": schemas.LOG_FILES,
    "view_messages": schemas.MESSAGES,
    "item_catalog": schemas.ITEMS,
    "item_export_files": schemas.TEXT_FILES,
    "item_csv_files": schemas.TEXT_FILES,
    "blocked_ips": schemas.IPS,
    "moderated_reviews": schemas.SPAM_LABELS,
}


class Shop:
    """Exposes the tables in a data directory as DataFrames for operators or as locations for jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def location(self, table: str) -> str:
        """Return the location of a table in `TABLE_SCHEMAS`, in the format that jobs accept."""
        return f"{self._data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table using its schema from `TABLE_SCHEMAS`."""
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self.location(table)
        )

    @property
    def views(self) -> DataFrame:
        return self.read("item_views")

    @property
    def reviews(self) -> DataFrame:
        return self.read("item_reviews")

    @property
    def items(self) -> DataFrame:
        return self.read("item_catalog")

    @property
    def blocked(self) -> DataFrame:
        return self.read("blocked_ips")

    @property
    def verdicts(self) -> DataFrame:
        return self.read("moderated_reviews")

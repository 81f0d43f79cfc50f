"""Helpers for inspecting Spark query plans and execution metrics."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_operator_details(df: DataFrame, operator: str) -> list[str]:
    """Return the details of each plan node whose name starts with `operator`."""
    return re.findall(
        rf"^\(\d+\) {operator}.*?\n\n",
        get_formatted_plan(df) + "\n\n",
        re.MULTILINE | re.DOTALL,
    )


def get_scanned_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns read by the plan's scans."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_formatted_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the rows written by shuffles that include `column`. Requires a non-adaptive plan."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds()
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = get_formatted_plan(df)
    assert [operator for operator in _UNSCALABLE_OPERATORS if operator in plan] == []

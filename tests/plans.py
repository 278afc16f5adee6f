"""Helpers for inspecting Spark physical plans, shuffle metrics and partition skew."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame) -> float:
    """Return the total number of rows shuffled. The DataFrame must already have been collected."""
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\([^)]*rowCount=([^)]+)\)",
        get_physical_plan(df),
    )
    return sum(map(float, row_counts))


def count_shuffled_bytes(df: DataFrame) -> float:
    """Return the total uncompressed bytes shuffled. The DataFrame must already have been collected."""
    stage_sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        get_physical_plan(df),
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB", "GiB"].index(unit)
        for size, unit in stage_sizes
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)

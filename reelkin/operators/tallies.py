"""Report tables whose size depends on a job's parameters rather than its input data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def sum_counts_by_settings(
    count_dfs: Sequence[DataFrame], **settings: Sequence[int | str]
) -> DataFrame:
    """Sum the count columns for every combination of setting values, filling missing counts with 0."""
    df = count_dfs[0].sparkSession.range(1, numPartitions=1).select()
    for name, values in settings.items():
        df = df.withColumn(name, explode(lit(list(values))))
    for count_df in count_dfs:
        df = df.unionByName(count_df, allowMissingColumns=True)
    count_cols = [name for name in df.columns if name not in settings]
    return df.groupBy(*settings).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so Spark can read it without Python tasks."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )

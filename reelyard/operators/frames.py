"""Helpers for creating, unioning and comparing DataFrames."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_surplus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with `surplus`: its count in `left` minus its count in `right`."""
    signed = union_all(
        [left.selectExpr("*", "1 AS _sign"), right.selectExpr("*", "-1 AS _sign")]
    )
    return signed.groupBy(*left.columns).agg(expr("sum(_sign) AS surplus"))


def literal_frame(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a list of rules.

    The rows are embedded in the query plan, so no Python worker is started.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)

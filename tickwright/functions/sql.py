"""SQL access: the pipeline's column functions as SQL functions, stages as views.

The functions are SQL-bodied (``CREATE TEMPORARY FUNCTION ... RETURN``), so
they are inlined into the plan like built-ins; nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tickwright.functions.columns import STAT_KEY_PATTERN

SQL_FUNCTIONS = {
    "price_change":
        "(price DOUBLE, previous_close DOUBLE) RETURNS DOUBLE "
        "RETURN price - previous_close",
    "change_percentage":
        "(price DOUBLE, previous_close DOUBLE) RETURNS DOUBLE "
        "RETURN try_divide(price - previous_close, nullif(previous_close, 0D)) * 100D",
    "stat_key":
        "(day DATE, symbol STRING, field STRING) RETURNS STRING "
        "RETURN concat_ws('-', date_format(day, 'yyyyMMdd'), symbol, field)",
    "stat_key_day":
        "(key STRING) RETURNS DATE "
        f"RETURN CASE WHEN key RLIKE '(?s){STAT_KEY_PATTERN}' "
        "THEN try_to_date(substr(key, 1, 8), 'yyyyMMdd') END",
    "stat_key_symbol":
        "(key STRING) RETURNS STRING "
        f"RETURN CASE WHEN key RLIKE '(?s){STAT_KEY_PATTERN}' "
        "AND try_to_date(substr(key, 1, 8), 'yyyyMMdd') IS NOT NULL "
        f"THEN regexp_extract(key, '(?s){STAT_KEY_PATTERN}', 2) END",
    "stat_key_field":
        "(key STRING) RETURNS STRING "
        f"RETURN CASE WHEN key RLIKE '(?s){STAT_KEY_PATTERN}' "
        "AND try_to_date(substr(key, 1, 8), 'yyyyMMdd') IS NOT NULL "
        f"THEN regexp_extract(key, '(?s){STAT_KEY_PATTERN}', 3) END",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the pipeline's functions as temporary SQL functions; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)


def register_user_function(spark: SparkSession, name: str, fn: Callable,
                           return_type: DataType | str) -> None:
    """Register a user's own Python function for SQL (a slow path: one call per row)."""
    spark.udf.register(name, fn, return_type)


def register_views(views: dict[str, DataFrame]) -> list[str]:
    """Register each stage as a temporary view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)

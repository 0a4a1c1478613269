"""User-defined functions: a Python greeting, a registered square and a SQL square.

Native expressions stay preferable: :func:`greeting_native` is the same
result as the Python function without leaving the JVM.  The Python
functions use Arrow batches (``useArrow`` / ``pandas_udf``), never
row-at-a-time pickling.  The module is pickled by value, so executors run
these functions without having the package installed.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def greet(name: str | None) -> str | None:
    """'Hello, <name>'; NULL in, NULL out."""
    return None if name is None else "Hello, " + name


greeting_udf = F.udf(greet, T.StringType(), useArrow=True)


def greeting_native(name: Column) -> Column:
    """The same greeting as a built-in expression."""
    return F.concat(F.lit("Hello, "), name)


@F.pandas_udf(T.LongType())
def square_long(values: pd.Series) -> pd.Series:
    """x * x for 64-bit integers, NULL for NULL."""
    v = values.astype("Int64")
    return v * v


def register_square(spark: SparkSession, name: str = "calculate_square") -> None:
    """Register :func:`square_long` for SQL under ``name`` with a declared BIGINT result."""
    spark.udf.register(name, square_long)


def describe_function(spark: SparkSession, name: str):
    """``DESCRIBE FUNCTION`` rows for a registered function."""
    return spark.sql("DESCRIBE FUNCTION IDENTIFIER(:f)", args={"f": name})


def create_float_square(spark: SparkSession, name: str = "square_float") -> None:
    """A SQL scalar function ``name(x FLOAT) RETURNS FLOAT`` computing x * x."""
    if not name.replace("_", "").isalnum():
        raise ValueError(f"invalid function name {name!r}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x FLOAT) RETURNS FLOAT RETURN x * x")

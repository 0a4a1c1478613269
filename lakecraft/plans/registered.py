"""Report on scalar functions registered for SQL: what the catalog says of each, and how a whole column fares with it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.udfs import create_float_square, describe_function, greeting_udf, register_square
from lakecraft.plans.payments import load_payments
from lakecraft.plans.subscribers import load_subscribers


def function_report(spark: SparkSession, name: str, column: DataFrame) -> DataFrame:
    """Call the function ``name`` in SQL on the only column of ``column``; one row with its description and counts.

    A name that is not registered is an error.
    """
    description = "\n".join(r[0] for r in describe_function(spark, name).collect())
    called = spark.sql(f"SELECT {name}(`{column.columns[0]}`) AS result FROM {{column}}", column=column)
    return called.agg(F.count("*").alias("calls"), F.count_if(F.col("result").isNull()).alias("null_results")).select(
        F.lit(name.lower()).alias("function_name"), F.lit(called.schema["result"].dataType.simpleString()).alias("return_type"),
        F.lit(description).alias("description"), "calls", "null_results")


def registered_functions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two squares and a greeting, and report on each."""
    register_square(spark, "calculate_square")
    create_float_square(spark, "calculate_square_sql")
    spark.udf.register("greet", greeting_udf)
    payments = load_payments(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        function_report(spark, "calculate_square", payments.select(F.col("retailer_id").cast("bigint"))),
        function_report(spark, "calculate_square_sql", payments.select(F.col("city_id").cast("float"))),
        function_report(spark, "greet", load_subscribers(spark, data_dir).select("first_name"))])

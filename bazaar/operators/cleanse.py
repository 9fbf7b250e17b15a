"""Cleansing: constant fills and exact-median imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_constant(df: DataFrame, column: str, value) -> DataFrame:
    """NULL in ``column`` becomes ``value``; empty strings stay as they are."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """One row: the exact median of the non-NULL values (mean of the two middle
    values for an even count) and that median rounded half to even to an integer.

    ``percentile`` keeps one counter per distinct value, which stays small for
    integer measures such as weights.
    """
    median = F.percentile(F.col(column), F.lit(0.5))
    return df.agg(median.alias("median_weight")).select(
        F.col("median_weight").cast("double").alias("median_weight"),
        F.bround(F.col("median_weight"), 0).cast("int").alias("imputed_weight"))


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """NULL in the integer ``column`` becomes the rounded median of the column."""
    imputed = exact_median(df, column).first()["imputed_weight"]
    if imputed is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(imputed).cast("int")))


def clean_products(products: DataFrame) -> DataFrame:
    """Missing category becomes 'unknown'; missing weight the median weight.

    The median is taken over the rows as read, repeats included.
    """
    return impute_median(fill_constant(products, "product_category_name", "unknown"), "product_weight_g")

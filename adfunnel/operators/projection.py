"""Projections written as SQL expression strings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def project(df: DataFrame, exprs) -> DataFrame:
    """Select, compute, rename and order columns from SQL expression strings.

    Expressions are parsed by Spark into the same plan as DataFrame expressions, so pruning
    and pushdown apply; e.g. ``project(df, ["sources", "upper(channels) AS ch"])``.
    """
    return df.selectExpr(*exprs)

"""Age bands, as native expressions and as a SQL function any query can call."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema

# A strict integer text: optional sign then ASCII digits, nothing else (\z, unlike $, does
# not accept a trailing line break).
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def age_band(age: Column) -> Column:
    """Band code of an integer age; '' (never NULL) for NULL or out-of-range ages."""
    expr = None
    for code, low, high in schema.AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(schema.NO_AGE_BAND))


def age_band_text(age: Column) -> Column:
    """Band code of an age given as text, parsed strictly: '18.0' and ' 18' give ''."""
    parsed = F.when(age.rlike(_INTEGER_TEXT), age.try_cast("int"))
    return age_band(parsed)


def age_band_sql(arg: str) -> str:
    """The band rule as a SQL CASE expression over the text argument ``arg``."""
    pattern = _INTEGER_TEXT.replace("\\", "\\\\")  # backslashes escaped inside a SQL literal
    parsed = f"(CASE WHEN {arg} RLIKE '{pattern}' THEN try_cast({arg} AS INT) END)"
    whens = " ".join(
        f"WHEN {parsed} BETWEEN {low} AND {high} THEN '{code}'" for code, low, high in schema.AGE_BANDS
    )
    return f"CASE {whens} ELSE '{schema.NO_AGE_BAND}' END"


def register_sql_functions(spark: SparkSession, name: str = "age_band") -> None:
    """Make ``age_band(age)`` callable from SQL in this session.

    It is a SQL function, so Catalyst inlines its CASE expression into the calling plan and
    keeps it inside whole-stage code generation, unlike an opaque UDF.  Integer arguments are
    cast to text first, so both ``age_band(age)`` and ``age_band('18')`` work.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age STRING) RETURNS STRING "
        f"RETURN {age_band_sql('age')}"
    )

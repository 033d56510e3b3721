"""Demographics read from an 18-character national id text.

The id holds 6 region digits, an 8-digit birth date, 3 sequence digits (odd for men) and a
check character.  The rules below only look at runs of ASCII digits; they do not validate
the id, so a malformed id gives NULL or an implausible age rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits 7-10 (birth year) of the first run of at least 10 ASCII digits.
BIRTH_YEAR_PATTERN = r"[0-9]{6}([0-9]{4})"
# Digit 17 (last sequence digit) of the first run of at least 17 ASCII digits.
SEQUENCE_DIGIT_PATTERN = r"[0-9]{16}([0-9])"
# The historical click rule: birth year inside a run of at least 14 digits ...
SCALED_BIRTH_YEAR_PATTERN = r"[0-9]{6}([0-9]{4})[0-9]{4}"
# ... and digit 18 (the check digit) of a run of at least 18 digits.
CHECK_DIGIT_PATTERN = r"[0-9]{17}([0-9])"


def as_of(as_of_year: int | None) -> Column:
    """The reference year for ages: the given year, else the run's calendar year."""
    if as_of_year is None:
        return F.year(F.current_date())
    return F.lit(int(as_of_year))


def _digits(idcard: Column, pattern: str) -> Column:
    # regexp_extract gives '' when nothing matches; try_cast turns that into NULL, so a bad
    # id never fails a job under ANSI mode.
    return F.regexp_extract(idcard, pattern, 1).try_cast("int")


def id_age(idcard: Column, as_of_year: int | None = None) -> Column:
    """Age in whole years: reference year minus the birth year; the birthday is ignored."""
    return (as_of(as_of_year) - _digits(idcard, BIRTH_YEAR_PATTERN)).cast("int")


def id_gender(idcard: Column) -> Column:
    """1 for an odd sequence digit, 0 for even, NULL without 17 consecutive digits."""
    return (_digits(idcard, SEQUENCE_DIGIT_PATTERN) % 2).cast("int")


def id_age_scaled(idcard: Column, as_of_year: int | None = None) -> Column:
    """The historical click-table age: the year difference divided by 10,000, as a double."""
    return (as_of(as_of_year) - _digits(idcard, SCALED_BIRTH_YEAR_PATTERN)).cast("double") / 10000.0


def id_tail_parity(idcard: Column) -> Column:
    """The historical click-table gender: parity of the 18th digit; NULL for ids ending in X."""
    return (_digits(idcard, CHECK_DIGIT_PATTERN) % 2).cast("int")


def idcard_shape(idcard: Column) -> Column:
    """'missing', 'valid18' (17 digits then a digit or X), 'valid15' (15 digits) or 'other'."""
    return (
        F.when(idcard.isNull(), F.lit("missing"))
        .when(idcard.rlike(r"^[0-9]{17}[0-9X]\z"), F.lit("valid18"))
        .when(idcard.rlike(r"^[0-9]{15}\z"), F.lit("valid15"))
        .otherwise(F.lit("other"))
    )


def is_valid18(idcard: Column) -> Column:
    """True for exactly 17 ASCII digits followed by an ASCII digit or upper-case X."""
    return F.coalesce(idcard.rlike(r"^[0-9]{17}[0-9X]\z"), F.lit(False))

"""Column-level building blocks.

Missing values: the source data writes "missing" as null, NaN, an empty string or an
infinite float. ``finite_or_null`` normalises a floating column so that Spark aggregates
skip such values; ``is_missing`` tests for any of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """The value as double when finite, else null (null, NaN and +-infinity)."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


as_finite = finite_or_null


def is_missing(c: str | Column, dtype: DataType | None = None) -> Column:
    """True for null, and for floating columns also NaN and +-infinity."""
    x = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return x.isNull()


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(_col(num), F.when(_col(den) != 0, _col(den)))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate over rows where both inputs are non-null.

    Null (not an error) for fewer than two pairs or zero variance.
    """
    sxy = F.regr_sxy(_col(y), _col(x))
    sxx = F.regr_sxx(_col(y), _col(x))
    syy = F.regr_syy(_col(y), _col(x))
    den = F.sqrt(sxx * syy)
    r = F.try_divide(sxy, F.when(den > 0, den))
    # Clamp rounding noise so that |r| <= 1 holds exactly.
    return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)


def clean_text(c: str | Column, lower: bool = False) -> Column:
    """Trim, collapse every run of (Unicode) white space to one space; '' becomes null."""
    s = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    s = F.regexp_replace(s, r"^ | $", "")
    if lower:
        s = F.lower(s)
    return F.when(s != "", s)


def iso_week_monday(d: str | Column) -> Column:
    """Monday of the ISO week that contains date ``d``."""
    return F.date_trunc("week", _col(d)).cast("date")


def year_label(d: str | Column) -> Column:
    return F.year(_col(d)).cast("string")


def quarter_label(d: str | Column) -> Column:
    """Labels such as '2019-Q3'."""
    return F.concat(F.year(_col(d)).cast("string"), F.lit("-Q"), F.quarter(_col(d)).cast("string"))


def month_label(d: str | Column) -> Column:
    """Labels such as '2019-7' (month not padded)."""
    return F.concat(F.year(_col(d)).cast("string"), F.lit("-"), F.month(_col(d)).cast("string"))

"""Column expressions shared by the operators. Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation."""

from mixwright.functions.columns import (
    as_finite,
    clean_text,
    finite_or_null,
    is_missing,
    iso_week_monday,
    month_label,
    quarter_label,
    safe_corr,
    safe_div,
    year_label,
)

__all__ = [
    "as_finite",
    "clean_text",
    "finite_or_null",
    "is_missing",
    "iso_week_monday",
    "month_label",
    "quarter_label",
    "safe_corr",
    "safe_div",
    "year_label",
]

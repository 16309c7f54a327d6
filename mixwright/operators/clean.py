"""Cleaning transforms: parsing, name and text normalisation, de-duplication."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixwright.functions.columns import clean_text


def snake_case(name: str) -> str:
    """'Theme Id' -> 'theme_id', 'searchVolume' -> 'search_volume', 'Unnamed: 2' -> 'unnamed_2'."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def clean_names(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Apply explicit renames, then snake-case every name; a collision raises."""
    renames = dict(renames or {})
    new = [snake_case(renames.get(c, c)) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after cleaning: {new}")
    return df.toDF(*new)


def parse_yyyymmdd(key: str | Column) -> Column:
    """A yyyyMMdd calendar key (integer) as a date; null unless it has exactly 8 digits
    forming a real date. Pure integer arithmetic, so it stays in generated code."""
    k = (F.col(key) if isinstance(key, str) else key).cast("long")
    y, m, d = F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int")
    shape_ok = (k >= 10_000_000) & (k <= 99_999_999) & (m >= 1) & (m <= 12) & (d >= 1)
    month_days = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(shape_ok, F.when(d <= month_days, F.make_date(y, m, d)))


def parse_date_formats(text: str | Column, formats: Sequence[str]) -> Column:
    """First format that parses; null when none does (never raises)."""
    s = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.try_to_date(s, f) for f in formats])


def canonical_labels(text: str | Column, labels: Sequence[str]) -> Column:
    """Trim and collapse white space, then map case-insensitively onto ``labels``;
    other text is kept as cleaned, and empty text becomes null."""
    c = clean_text(text)
    out = c
    for lab in reversed(labels):
        out = F.when(F.lower(c) == lab.lower(), F.lit(lab)).otherwise(out)
    return out


def slug(label: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_")

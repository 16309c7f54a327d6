"""Shared helpers: reading the corpus tables and fixed-size membership filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns whose names (in any case) an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def by_position(docs: DataFrame, operate: Callable[..., DataFrame], added: Sequence[str] = (), **columns: str) -> DataFrame:
    """What ``operate`` makes of ``docs``, whose columns are named by position while it works.

    An operator's own names thus never meet those of the input. ``columns`` are the options of ``operate`` that name
    columns. The result has the columns of ``docs``, but for those named like one in ``added``, and then ``added``.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    place = {c.lower(): name for c, name in names.items()}
    found = operate(docs.toDF(*names.values()), **{option: place[c.lower()] for option, c in columns.items()})
    replaced = {a.lower() for a in added}
    return found.select(*[F.col(name).alias(c) for c, name in names.items() if c.lower() not in replaced], *added)


#: Whole texts sent to a Python worker at once.
TEXTS_AT_ONCE = 1000


@contextmanager
def batches_of(spark: SparkSession, rows: int = TEXTS_AT_ONCE) -> Iterator[None]:
    """Within it, jobs send at most so many rows at once to Python: texts can be long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Membership:
    """A fixed-size filter that says whether a key may belong to a set.

    Keys fall into ``2**bits`` slots of a bitmap that takes ``2**bits / 8`` bytes however
    many keys there are (2 MB by default), so broadcasting it is always safe. A key of the
    set always passes; a strange key passes when it shares a slot, so callers follow up
    with an exact join.
    """

    def __init__(self, keys: DataFrame, key: Column, bits: int = 24):
        self.bits = bits
        slot = self._slot(key)
        self.maps = keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bitmap"))

    def _slot(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 << self.bits))

    def mark(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """``df`` with a boolean column ``name``: false only for keys outside the set."""
        slot = self._slot(key)
        at = F.bitmap_bit_position(F.col("_slot"))
        byte = F.conv(F.hex(F.substring(F.col("_bitmap"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
        found = F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1
        return (df.withColumn("_slot", slot).withColumn("_bucket", F.bitmap_bucket_number("_slot"))
                .join(F.broadcast(self.maps), "_bucket", "left")
                .withColumn(name, F.coalesce(found, F.lit(False)))
                .drop("_slot", "_bucket", "_bitmap"))


def drop_keys(df: DataFrame, key: Column, keys: DataFrame, bits: int = 24) -> DataFrame:
    """``df`` without the rows whose key is in the one-column table ``keys``.

    Only rows that the filter suspects are shuffled to the exact join; a null key stays.
    """
    name = keys.columns[0]
    marked = Membership(keys, F.col(name), bits).mark(df.withColumn("_key", key), F.col("_key"), "_maybe")
    suspects = marked.filter("_maybe").join(keys.select(F.col(name).alias("_key")), "_key", "left_anti")
    return marked.filter("not _maybe").unionByName(suspects).select([F.col(f"`{c}`") for c in df.columns])


def keep_keys(df: DataFrame, key: str, keys: DataFrame, bits: int = 24) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one-column table ``keys``."""
    name = keys.columns[0]
    marked = Membership(keys, F.col(name), bits).mark(df, F.col(key), "_maybe")
    return marked.filter("_maybe").drop("_maybe").join(keys.select(F.col(name).alias(key)), key, "left_semi")

"""Exact duplicates by progressive refinement: length, then a prefix hash, then a full hash.

Texts that are alone with their length, or with their length and prefix, can't have a
copy, so only the remaining ones are hashed in full. What earlier levels pass on is a
fixed-size bitmap, never the texts: each level is one scan with a small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwright.llm.tables import Membership, by_position, read

RESULT = ("keep_id", "group_size", "kept")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 256, filter_bits: int = 24) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` for each row.

    Texts are equal when identical, character for character; null counts as the empty
    text. The row with the largest id stays. Rows that repeat an id and its text are
    members of the group like any other and are all ``kept`` if their id is; a null id stays
    only where no member has one. Input columns named like a result column are replaced.
    """
    return by_position(docs, lambda rows, **names: _grouped(rows, **names, prefix_chars=prefix_chars, filter_bits=filter_bits),
                       RESULT, id_col=id_col, text_col=text_col)


def _grouped(docs: DataFrame, id_col: str, text_col: str, prefix_chars: int = 256, filter_bits: int = 24) -> DataFrame:
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    length, head = F.length(text), F.xxhash64(F.substring(text, 1, prefix_chars))
    rows = docs.select(text.alias("_text"), length.alias("_length"))

    lengths = rows.groupBy("_length").count().filter("count > 1")
    rows = Membership(lengths, F.col("_length"), filter_bits).mark(rows, F.col("_length"), "_same").filter("_same")
    heads = (rows.select("_length", F.xxhash64(F.substring("_text", 1, prefix_chars)).alias("_head"))
             .groupBy("_length", "_head").count().filter("count > 1"))

    seen = Membership(heads, F.struct("_length", "_head"), filter_bits)
    rows = docs.withColumns({"_length": length, "_head": head, "_id": F.col(f"`{id_col}`")})
    rows = seen.mark(rows, F.struct("_length", "_head"), "_same").drop("_length", "_head")
    # A text without a possible copy gets a key of its own, which also spreads the join.
    rows = rows.withColumn("_key", F.when(F.col("_same"), F.unhex(F.sha2(text, 256)))
                           .otherwise(F.concat(F.lit("id "), F.coalesce(F.col("_id").cast("string"), F.lit("")))
                                      .cast("binary")))
    groups = (rows.filter("_same").groupBy("_key")
              .agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size")).filter("_size > 1"))
    return (rows.join(groups, "_key", "left")
            .withColumns({"keep_id": F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep")),
                          "group_size": F.coalesce("_size", F.lit(1).cast("long"))})
            .withColumn("kept", F.col("_id").eqNullSafe(F.col("keep_id")))
            .drop("_key", "_same", "_id", "_keep", "_size"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``.

    Of rows that also repeat the id, or have none, any one stays.
    """
    return by_position(docs, _one_of_each, id_col=id_col, text_col=text_col)


def _one_of_each(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    marked = _grouped(docs, id_col, text_col).filter("kept")
    copied = marked.filter("group_size > 1").withColumn("_key", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return marked.filter("group_size = 1").unionByName(copied.dropDuplicates(["_key"]).drop("_key"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's digest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return duplicate_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

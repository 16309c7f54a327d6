"""License notices in texts by diagonal voting.

Every pair of neighbouring words is hashed and joined to the places where known notices
have the same pair. A notice that stands in a text gives many hits whose distance between
text position and notice position is equal: one diagonal. Words added to or missing from
the copy shift later hits to a neighbouring diagonal, so close diagonals are merged before
the span is checked against the notice's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mixwright.llm.tables import read
from mixwright.session import cut_lineage

#: Phrases that count wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening sentences of common license notices, found in altered form too.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under the creative commons attribution sharealike license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)
GRAM = 2
#: Lower-cases A-Z and turns ASCII characters that no word holds into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _word_hash(word: bytes) -> int:
    """A 62-bit hash, never 0."""
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little") >> 2 | 1


def _grams(hashes: np.ndarray) -> np.ndarray:
    """The hash of each pair of neighbouring words; 0 where a word is no template's."""
    first, second = hashes[:-1].astype(np.uint64), hashes[1:].astype(np.uint64)
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
    return np.where((first != 0) & (second != 0), mixed, np.uint64(0)).astype(np.int64)


def templates() -> list[tuple[int, int, int]]:
    """(template, position, gram hash) of all phrases and notices; a few hundred rows."""
    texts = [*PHRASES, *(text for _, text in NOTICES)]
    return [(i, at, int(gram)) for i, text in enumerate(texts)
            for at, gram in enumerate(_grams(np.array([_word_hash(w.encode()) for w in text.split()], np.int64)))]


def _labels() -> list[tuple[int, str, bool, int]]:
    return [(i, label, i < len(PHRASES), len(text.split())) for i, (label, text) in
            enumerate([*((label, text) for text, label in PHRASES.items()), *NOTICES])]


def word_grams(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, ``n_words`` and the hashed word pairs that some template holds, with positions."""
    kind = dict(docs.dtypes)[id_col]
    vocabulary = {w.encode(): _word_hash(w.encode()) for text in [*PHRASES, *(t for _, t in NOTICES)] for w in text.split()}
    known = np.unique([gram for _, _, gram in templates()])
    pairs = pa.list_(pa.struct([("position", pa.int64()), ("gram", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").translate(WORD_BYTES).split()
                counts.append(len(words))
                grams = _grams(np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))) if len(words) > 1 else known[:0]
                at = np.flatnonzero(grams)
                at = at[np.isin(grams[at], known)]
                found.append([{"position": p, "gram": g} for p, g in zip(at.tolist(), grams[at].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pairs)],
                                             names=[id_col, "n_words", "grams"])

    return docs.select(F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b""))).mapInArrow(
        scan, f"`{id_col}` {kind}, n_words long, grams array<struct<position: long, gram: long>>")


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least: float = 0.8, drift: int = 3) -> DataFrame:
    """Each row's id, ``n_words`` and ``spans``: (label, exact, first, last, share).

    ``first`` and ``last`` are the span's first and last word, counted from 0. Exact spans are
    phrases word for word; others are notices of which at least ``least`` of the words stand
    within ``drift`` added or missing words. Null and empty texts have no words and no
    spans; repeated rows give one row each. Other columns are not carried.
    """
    spark = docs.sparkSession
    rows = cut_lineage(word_grams(docs, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()))
    places = spark.createDataFrame(templates(), "template int, at long, gram long")
    names = spark.createDataFrame(_labels(), "template int, label string, exact boolean, n int")
    hits = (rows.select("_row", F.inline("grams")).join(F.broadcast(places), "gram")
            .withColumn("diagonal", F.col("position") - F.col("at")))
    # A diagonal holds one hit a template position at most, so these arrays are short.
    votes = (hits.groupBy("_row", "template", "diagonal").agg(F.collect_set("at").alias("ats"))
             .join(F.broadcast(names), "template"))
    exact = (votes.filter(F.col("exact") & (F.size("ats") == F.col("n") - GRAM + 1))
             .select("_row", "label", "exact", F.col("diagonal").alias("first"),
                     (F.col("diagonal") + F.col("n") - 1).alias("last"), F.lit(1.0).alias("share")))
    order = Window.partitionBy("_row", "template").orderBy("diagonal")
    far = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > drift).cast("int"), F.lit(1))
    covered = F.array_distinct(F.flatten(F.transform("ats", lambda at: F.array(at, at + 1))))
    merged = (votes.filter("not exact").withColumn("_far", far).withColumn("_group", F.sum("_far").over(order))
              .groupBy("_row", "template", "_group", "label", "exact", "n")
              .agg(F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
                   F.min(F.col("diagonal") + F.array_min("ats")).alias("first"),
                   F.max(F.col("diagonal") + F.array_max("ats") + GRAM - 1).alias("last"))
              .withColumn("share", F.size(covered) / F.col("n")))
    merged = merged.filter((F.col("share") >= least) & (F.col("last") - F.col("first") < F.col("n") + drift))
    span = F.struct("label", "exact", F.col("first").cast("long").alias("first"), F.col("last").cast("long").alias("last"), "share")
    spans = exact.unionByName(merged.select(exact.columns)).groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.expr("cast(array() as array<struct<label: string, exact: boolean, first: bigint, last: bigint, share: double>>)")
    return (rows.drop("grams").join(spans, "_row", "left").drop("_row").withColumn("spans", F.coalesce("spans", none)))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, and where its plain phrases stand."""
    labels = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts: Column = F.transform("_exact", lambda s: s["first"])
    found = license_spans(read(spark, data_dir, "documents")).withColumn("_exact", F.filter("spans", lambda s: s["exact"]))
    return found.select("doc_id", "n_words", F.size("_exact").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels("_exact").alias("base_labels"), labels("spans").alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))

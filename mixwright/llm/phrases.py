"""Collocations: phrases whose words stand together more often than their parts suggest.

Texts are stored once as blocks of word numbers. Prefix polynomials over word hashes give the
fingerprint of every run of words by one subtraction. Fingerprints are counted per block, shuffled
by ranges together with the block that they point to, and added up. Each block then gets back the
fingerprints that are frequent, reads their words in its own text and counts those: so runs that
share a fingerprint are told apart, and only frequent phrases ever become strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mixwright.llm.tables import read
from mixwright.session import cut_lineage, job_dir

#: A byte that UTF-8 text never holds; it marks the end of a piece.
BREAK = b"\xff"
#: Lower-cases A-Z, ends pieces at ``.,;:!?`` and line breaks, and leaves space as the only other divider.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else 0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
LOW = np.uint64(32)
BLOCKS = "block long, lang string, words binary, numbers binary, n long"


class _Block:
    """Word numbers of the texts of one language; piece ends have the number 0."""

    def __init__(self) -> None:
        self.numbers = {BREAK: 0}
        self.lines: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = (text.translate(LETTERS).replace(BREAK, b" \xff ") + b" \xff").split(b" ")
        number = self.numbers
        line = np.fromiter([number.setdefault(word, len(number)) for word in words if word], np.uint32)
        self.lines.append(line)
        self.size += len(line)


def word_blocks(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", words: int = 2_000_000) -> DataFrame:
    """The texts of ``docs`` as blocks of about ``words`` words of one language, written as a table."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        open_blocks: dict[str, _Block] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for lang, block in open_blocks.items():
                line = np.concatenate(block.lines)
                yield pa.RecordBatch.from_pylist([{"block": number, "lang": lang, "words": b" ".join(block.numbers), "numbers": line.tobytes(),
                                                   "n": int(np.count_nonzero(line))}], pa.schema(
                    [("block", pa.int64()), ("lang", pa.string()), ("words", pa.binary()), ("numbers", pa.binary()), ("n", pa.int64())]))
                number += 1
            open_blocks.clear()

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                block = open_blocks.setdefault(lang, _Block())
                size -= block.size
                block.add(text.as_py())
                size += block.size
                if size > words:
                    yield from flush()
                    size = 0
        yield from flush()

    path = job_dir(docs.sparkSession, "phrases")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    (docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
     .mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def fingerprints(numbers: np.ndarray, hashes: np.ndarray, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a run of ``n`` words starts, and each run's fingerprint.

    With ``P[i]`` the sum of ``hashes[j] * BASE**j`` over ``j < i``, a run's fingerprint is
    ``(P[i + n] - P[i]) / BASE**i``, in whole numbers modulo 2**64.
    """
    count = max(len(numbers) - n + 1, 0)
    ends = np.concatenate([[0], np.cumsum(numbers == 0)])
    at = np.flatnonzero(ends[n:n + count] == ends[:count])
    powers = lambda base: np.concatenate([[np.uint64(1)], np.full(len(numbers), base)]).cumprod(dtype=np.uint64)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[numbers] * powers(BASE)[:-1], dtype=np.uint64)])
    found = (prefix[at + n] - prefix[at]) * powers(INVERSE)[at] + np.uint64((seed + n * int(BASE)) % 2**64)
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return at, found ^ (found >> np.uint64(29))


def _opened(words: bytes, numbers: bytes, lang: str) -> tuple[np.ndarray, np.ndarray, int, list[bytes]]:
    names = words.split(b" ")
    return (np.frombuffer(numbers, np.uint32), np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names)),
            xxhash.xxh64_intdigest(lang), names)


def _ranged(prints: np.ndarray, ranges: int) -> np.ndarray:
    """Fingerprints shortened to their range (upper half) and 32 more bits."""
    return ((prints >> LOW) * np.uint64(ranges) >> LOW << LOW) | (prints & np.uint64(0xFFFFFFFF))


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values that hold the parts of ``values`` between ``starts``."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])


def _counted(blocks: DataFrame, most_words: int, ranges: int) -> DataFrame:
    """Per block and range: fingerprints with the number of their occurrences in the block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block, lang, words, line = (batch.column(c)[row].as_py() for c in range(4))
                numbers, hashes, seed, _ = _opened(words, line, lang)
                for n in range(1, most_words + 1):
                    prints, counts = np.unique(_ranged(fingerprints(numbers, hashes, n, seed)[1], ranges), return_counts=True)
                    places = prints >> LOW
                    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])) if len(prints) else np.zeros(0, np.int64)
                    bounds = np.append(first, len(prints))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(places[first].astype(np.int64)), pa.array(np.full(len(first), block, np.int64)),
                         _packed(prints.astype(np.uint32), bounds), _packed(counts.astype(np.uint32), bounds)],
                        names=["place", "block", "prints", "counts"])

    return blocks.select("block", "lang", "words", "numbers").mapInArrow(count, "place long, block long, prints binary, counts binary")


def _frequent(counted: DataFrame, least: int) -> DataFrame:
    """The fingerprints of each block that occur ``least`` times in all blocks together."""
    def merged(place: int, rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        prints = np.concatenate([np.frombuffer(p, np.uint32) for _, p, _ in rows])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for _, _, c in rows])
        values, at = np.unique(prints, return_inverse=True)
        stays = (np.bincount(at, counts, len(values)) >= least)[at]
        bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for _, p, _ in rows])])
        kept = np.concatenate([[0], np.cumsum(stays)])[bounds]
        return pa.RecordBatch.from_arrays([pa.array([b for b, _, _ in rows], pa.int64()), pa.array([place] * len(rows), pa.int64()),
                                           _packed(prints[stays], kept)], names=["block", "place", "prints"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for place, block, prints, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place != current and rows:
                    yield merged(current, rows)
                    rows = []
                current = place
                rows.append((block, prints, counts))
        if rows:
            yield merged(current, rows)

    return (counted.repartition("place").sortWithinPartitions("place")
            .mapInArrow(merge, "block long, place long, prints binary").filter("length(prints) > 0"))


def _phrases(blocks: DataFrame, frequent: DataFrame, most_words: int, ranges: int) -> DataFrame:
    """Phrases, read from the text of each block where a frequent fingerprint points to them."""
    def materialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lang, words, line, found = (batch.column(c)[row].as_py() for c in range(4))
                numbers, hashes, seed, names = _opened(words, line, lang)
                wanted = np.concatenate([np.frombuffer(f["prints"], np.uint32) | (np.uint64(f["place"]) << LOW) for f in found])
                wanted.sort()
                texts = pa.array([b"", *names[1:]], pa.binary()).cast(pa.string())
                for n in range(1, most_words + 1):
                    at, prints = fingerprints(numbers, hashes, n, seed)
                    prints = _ranged(prints, ranges)
                    slot = np.minimum(np.searchsorted(wanted, prints), len(wanted) - 1)
                    at = at[wanted[slot] == prints]
                    # Runs are equal if their words are; each step numbers the runs that are one word longer.
                    same = np.zeros(len(at), np.uint64)
                    for i in range(n):
                        same, first, back, counts = np.unique((same << LOW) | numbers[at + i], return_index=True, return_inverse=True, return_counts=True)
                        same = back.astype(np.uint64)
                    starts = at[first]
                    parts = [texts.take(pa.array(numbers[starts + i])) for i in range(n)]
                    phrase = pc.binary_join_element_wise(*parts, " ") if n > 1 else parts[0]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), phrase, pa.array(np.full(len(phrase), n), pa.int32()),
                                                      pa.array(counts, pa.int64())], names=["lang", "phrase", "size", "a"])

    found = frequent.groupBy("block").agg(F.collect_list(F.struct("place", "prints")).alias("found"))
    return (blocks.join(found.hint("shuffle_hash"), "block").select("lang", "words", "numbers", "found")
            .mapInArrow(materialise, "lang string, phrase string, size int, a long"))


def phrase_counts(blocks: DataFrame, most_words: int = 3, least: int = 10, range_size: int = 4_000_000) -> DataFrame:
    """(lang, phrase, size, a) for all runs of up to ``most_words`` words that occur ``least`` times.

    ``range_size`` bounds the fingerprints that are added up at once; their ranges grow with the texts.
    """
    total = blocks.agg(F.sum("n")).first()[0] or 0
    ranges = 1 + total * most_words // range_size
    frequent = cut_lineage(_frequent(_counted(blocks, most_words, ranges), least))
    return (_phrases(blocks, frequent, most_words, ranges).groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"))
            .filter(F.col("a") >= least))


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with the lowest-scoring cut: ``l`` and ``r`` of its parts, and ``score``.

    The score is a million times ``a * a / (l * r)``, rounded down, in exact decimals.
    """
    words = F.split("phrase", " ", -1)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = (phrases.select("lang", "phrase", "size", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    side = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    whole = "cast({} as decimal(19,0))"
    score = F.expr(f"(1000000BD * {whole.format('a')} * {whole.format('a')}) div ({whole.format('l')} * {whole.format('r')})")
    return (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).withColumn("score", score)
            .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 3, least: int = 10,
                 contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``most_words`` words of each language, best first.

    Words are divided by space and tabs within pieces that end at ``.,;:!?`` and line breaks, and A-Z count as
    lower case. A phrase is left out if a longer one that occurs ``least`` times or more holds it and has at least
    ``contained`` percent of its occurrences. Ties go to the more frequent, then to the first in byte order. A null
    text counts as empty and a null language as ``und``. ``n`` is the number of the language's words.
    """
    blocks = word_blocks(docs, text_col, lang_col)
    counts = cut_lineage(phrase_counts(blocks, most_words, least))
    phrases = counts.filter("size > 1")
    words = F.split("phrase", " ", -1)
    inner = phrases.filter("size > 2").select("lang", "a", "size", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
    inner = (inner.select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("at"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("part")), " ").alias("phrase")).agg(F.max("a").alias("longer")))
    whole = phrases.join(inner, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(whole, counts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    sizes = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read(spark, data_dir, "documents"))

"""Near-duplicates by order min-hashing of word shingles.

A shingle is five words with the number of its occurrence in the text, so repeats count. For
each of many hash functions a text's two smallest shingles are kept in text order; two
texts agree on such a pair only if they share both shingles in the same order, which makes
agreement follow edit similarity. Texts that agree on a band of pairs are candidates,
and an alignment of their shingles near the diagonal decides. Where many texts agree on a
band, for instance by a common passage, their rarest shingles select the candidates.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mixwright.llm.components import connected_components
from mixwright.llm.tables import batches_of, by_position, drop_keys, keep_keys, read
from mixwright.session import cut_lineage

SHINGLE = 5
#: Lower-cases A-Z and turns ASCII punctuation into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Odd multipliers for mixing 64-bit numbers.
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Low bits that hold a shingle's place among those of its text.
PLACE_BITS = np.uint64(24)
#: Low bits of a shingle that choose the counter of its uses.
COUNTER_BITS = 21
#: Numbers of 64 bits in a text's parity bitmap.
PARITIES = 8
#: Pairs whose shingles are sent to a Python worker at once.
PAIRS_AT_ONCE = 1000


def word_hashes(text: bytes) -> np.ndarray:
    """The 64-bit hash of each word of a text, in order."""
    words = text.translate(WORD_BYTES).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, in order; a shorter text is one run."""
    if not len(words):
        return words
    if len(words) < SHINGLE:
        words = np.concatenate([words, np.zeros(SHINGLE - len(words), np.uint64)])
    total = words[: len(words) - SHINGLE + 1].copy()
    for i in range(1, SHINGLE):
        total = total * MIX[0] + words[i: len(words) - SHINGLE + 1 + i]
    return _mix(total)


def numbered(hashes: np.ndarray, text: np.ndarray | None = None) -> np.ndarray:
    """``hashes`` with each repeat (within its ``text``) changed by its occurrence number."""
    keys = hashes if text is None else hashes ^ (text.astype(np.uint64) * MIX[2])
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])
    if not same.any():
        return hashes
    at = np.arange(len(keys))
    nth = at - np.maximum.accumulate(np.where(same, 0, at))
    out = hashes.copy()
    again = order[same]
    out[again] = _mix(hashes[again] + nth[same].astype(np.uint64) * MIX[2])
    return out


def signatures(texts: list[np.ndarray], bands: int, pairs: int) -> np.ndarray:
    """Band keys, one row a text; ``texts`` are non-empty arrays of shingle hashes."""
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    all_hashes = numbered(np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes))
    place = (np.arange(len(all_hashes)) - np.repeat(starts, sizes)).astype(np.uint64)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    keys = np.zeros((len(texts), bands), np.uint64)
    for band in range(bands):
        for pair in range(pairs):
            x = _mix(all_hashes * MIX[0] + np.uint64((band * pairs + pair + 1) * int(MIX[2]) % 2**64)) & ~low | place
            first = np.minimum.reduceat(x, starts)
            x[starts + (first & low).astype(np.int64)] = NONE
            second = np.minimum.reduceat(x, starts)
            swap = (second & low) < (first & low)
            a, b = np.where(swap, second, first) >> PLACE_BITS, np.where(swap, first, second) >> PLACE_BITS
            keys[:, band] = _mix(keys[:, band] * MIX[0] + a * MIX[1] + b + np.uint64(band))
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles of two texts that align in order, over all their shingles.

    At a similarity of ``least`` only so many shingles can be unmatched, and no match of the
    alignment lies farther from the diagonal than that; the others are left out. The longest
    run of matches that rises in both texts is the alignment.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not len(a):
        return 0.0
    _, i, j = np.intersect1d(numbered(a), numbered(b), assume_unique=True, return_indices=True)
    band = math.ceil((len(a) + len(b)) * (1 - least) / (1 + least))
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    common = len(j)
    if common >= least * (len(a) + len(b) - common) and (np.diff(j) < 0).any():
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        common = len(ends)
    return common / (len(a) + len(b) - common)


def _signed(docs: DataFrame, id_col: str, text_col: str, bands: int, pairs: int) -> DataFrame:
    """Id, ``text_key`` (equal for equal texts) and band keys of every document."""
    kind = dict(docs.dtypes)[id_col]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[list[int]] = [[] for _ in range(len(batch))]
            held, size = [], 0

            def flush() -> None:
                if held:
                    for (i, _), line in zip(held, signatures([t for _, t in held], bands, pairs).view(np.int64).tolist(), strict=True):
                        keys[i] = line
                    held.clear()

            for i, text in enumerate(batch.column(2)):
                found = shingles(word_hashes(text.as_py()))
                if len(found):
                    held.append((i, found))
                    size += len(found)
                if size > 300_000:
                    flush()
                    size = 0
            flush()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))],
                                             names=[id_col, "text_key", "bands"])

    return _keyed(docs, text_col).select(F.col(f"`{id_col}`"), "text_key", F.col("_text").cast("binary")).mapInArrow(
        sign, f"`{id_col}` {kind}, text_key binary, bands array<long>")


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.withColumns({"_text": text, "text_key": F.unhex(F.md5(text.cast("binary")))})


def _shingled(docs: DataFrame, text_col: str, needed: DataFrame) -> DataFrame:
    """``text_key`` and packed shingle hashes of the texts whose keys are in ``needed``."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingles(word_hashes(t.as_py())).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["text_key", "shingles"])

    texts = keep_keys(_keyed(docs, text_col).select("text_key", F.col("_text").cast("binary").alias("_text")), "text_key", needed)
    with batches_of(docs.sparkSession):
        return cut_lineage(texts.dropDuplicates(["text_key"]).mapInArrow(shorten, "text_key binary, shingles binary"))


def _aligned(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of text keys whose ``texts`` align well enough."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [aligned_similarity(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), least) >= least
                    for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    side = lambda name: texts.select(F.col("text_key").alias(name), F.col("shingles").alias(f"of_{name}"))
    with batches_of(pairs.sparkSession, PAIRS_AT_ONCE):
        return cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
                           .mapInArrow(align, "a binary, b binary"))


def _verified(pairs: DataFrame, docs: DataFrame, text_col: str, least: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts in ``docs`` align well enough."""
    pairs = cut_lineage(pairs)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    return _aligned(pairs, _shingled(docs, text_col, needed), least)


def _counters(texts: DataFrame) -> np.ndarray:
    """Uses of shingles in ``texts``; those with equal low bits share a counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                lines = [_counter(numbered(np.frombuffer(t.as_py(), np.uint64))) for t in batch.column(0).slice(at, 256)]
                found, n = np.unique(np.concatenate(lines), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n, pa.int64())], names=["counter", "n"])

    used = texts.select("shingles").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    total = np.ones(1 << COUNTER_BITS, np.int64)
    total[used["counter"].to_numpy()] = used["n"].to_numpy()
    return total


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << COUNTER_BITS) - 1)).astype(np.int64)


def rare_shingles(hashes: np.ndarray, counters: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """A text's rarest shingles, and how many of its shingles are as common or more.

    There are as many as it takes for any two texts of similarity ``least`` to share one. Those
    that no other text has are left out.
    """
    hashes = numbered(hashes)
    uses = counters[_counter(hashes)]
    order = np.lexsort((hashes, uses))[:len(hashes) - math.ceil(least * len(hashes) - 1e-6) + 1]
    rest = len(hashes) - np.arange(len(order))
    shared = uses[order] > 1
    return hashes[order][shared], rest[shared]


def parity(hashes: np.ndarray) -> np.ndarray:
    """A bitmap that says of each group of shingles whether the text holds an odd number of them.

    Where two texts' bitmaps differ, one text has a shingle that the other lacks.
    """
    bits = np.bincount((numbered(hashes) >> np.uint64(32) & np.uint64(64 * PARITIES - 1)).astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _rare_pairs(texts: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of ``texts`` with different roots that may reach a similarity of ``least``.

    Let both texts' shingles be in one order, rare ones first. Then all that they share lies from the
    first shared one on, so the shorter of the two remainders bounds what they share. Their parity bitmaps
    bound from below what they don't share.
    """
    sent = texts.sparkSession.sparkContext.broadcast(_counters(texts))
    parities = [f"parity_{i}" for i in range(PARITIES)]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                lines = [np.frombuffer(t.as_py(), np.uint64) for t in part.column(2)]
                found = [rare_shingles(line, sent.value, least) for line in lines]
                owner = np.repeat(np.arange(len(lines)), [len(keys) for keys, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), part.column(1).take(pa.array(owner)),
                     pa.array(np.concatenate([keys for keys, _ in found]).view(np.int64)), pa.array(np.concatenate([rest for _, rest in found]), pa.int64()),
                     pa.array(np.array([len(line) for line in lines])[owner], pa.int64()),
                     *map(pa.array, np.array([parity(line) for line in lines])[owner].T)], names=["node", "root", "key", "rest", "size", *parities])

    rooted = (texts.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
              .select("text_key", F.coalesce("root", "text_key").alias("root"), "shingles"))
    keys = cut_lineage(rooted.mapInArrow(choose, ", ".join(["node binary, root binary, key long, rest long, size long", *(f"{p} long" for p in parities)])))
    # Each pair has a text outside its key's largest group, so large groups are never paired with themselves.
    largest = keys.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("largest"),
                                                                     F.count(F.lit(1)).alias("roots")).filter("roots > 1")
    outside = keys.join(largest, "key").filter("root != largest")
    one, two = outside.alias("one"), keys.alias("two")
    enough = F.least("one.rest", "two.rest") >= (F.col("one.size") + F.col("two.size")) * F.lit(least / (1 + least)) - 1e-6
    apart = sum((F.bit_count(F.col(f"one.{p}").bitwiseXOR(F.col(f"two.{p}"))) for p in parities), F.lit(0))
    alike = apart <= (F.col("one.size") + F.col("two.size")) * F.lit((1 - least) / (1 + least)) + 1e-6
    return (one.join(two, (F.col("one.key") == F.col("two.key")) & (F.col("one.root") != F.col("two.root")) & enough & alike)
            .select(F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                          bands: int = 14, pairs: int = 2) -> DataFrame:
    """Each row's id, ``class_id`` (the smallest id of its group) and ``kept``.

    Texts are near-duplicates when ``least`` of their five-word shingles align; groups are what
    such links connect. Case and ASCII punctuation don't matter; null counts as empty, and
    texts without words are grouped only when identical. One row comes back for each input
    row. Other columns are not carried.

    Equal texts are one node from the start. In a bucket every text is first compared with the one that
    meets the most texts in all its buckets: the original of many altered copies meets more than each of them,
    so large groups are settled with one link a text. What then still lies
    apart in a bucket is compared along an order that another band gives. Texts of buckets that
    are in several groups even then are compared with all texts of other groups that share
    one of their rarest shingles, so no pair of a bucket is missed.
    """
    found = _grouped(docs, id_col, text_col, least, bands, pairs)
    classes = found.groupBy("root").agg(F.min("_id").alias("class_id"))
    return (found.join(classes, "root").withColumn("kept", F.col("_id").eqNullSafe(F.col("class_id")))
            .select(F.col("_id").alias(id_col), "class_id", "kept"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, least: float = 0.8, bands: int = 14, pairs: int = 2) -> DataFrame:
    """``_id``, ``text_key`` and ``root`` of each row; rows of a group have one root."""
    with batches_of(docs.sparkSession):
        rows = cut_lineage(_signed(docs, id_col, text_col, bands, pairs))
    texts = rows.groupBy("text_key").agg(F.first("bands").alias("bands"))
    other = F.get("bands", (F.col("_band") + 1) % F.lit(bands))
    buckets = cut_lineage(texts.select("text_key", "bands", F.posexplode("bands").alias("_band", "bucket"))
                          .select("bucket", F.col("text_key").alias("node"), other.alias("other")))
    full = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = cut_lineage(buckets.join(full, "bucket"))
    central = met.join(met.groupBy("node").agg(F.sum("n").alias("met")), "node")
    heads = central.groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("a"))
    shared = cut_lineage(met.drop("n").join(heads, "bucket"))
    tried = cut_lineage(shared.filter("a != node").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
    links = _verified(tried, docs, text_col, least)
    roots = connected_components(links)

    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("bucket", "root").agg(F.min(F.struct("other", "node")).alias("first"))
    previous = F.lag("first").over(Window.partitionBy("bucket").orderBy("first"))["node"]
    chain = apart.select(previous.alias("_p"), F.col("first")["node"].alias("_q")).filter("_p is not null")
    chain = chain.select(F.least("_p", "_q").alias("a"), F.greatest("_p", "_q").alias("b")).distinct()
    chain = cut_lineage(chain.join(tried, ["a", "b"], "left_anti"))
    tried = tried.unionByName(chain)
    links = links.unionByName(_verified(chain, docs, text_col, least))
    roots = connected_components(links)

    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    split = split.filter("n > 2 and low != high").select("bucket")
    crowded = cut_lineage(placed.join(split, "bucket", "left_semi").select(F.col("node").alias("text_key")).distinct())
    if not crowded.isEmpty():
        crowded = _shingled(docs, text_col, crowded)
        pairs_left = cut_lineage(_rare_pairs(crowded, roots, least).join(tried, ["a", "b"], "left_anti"))
        links = links.unionByName(_aligned(pairs_left, crowded, least))
        roots = connected_components(links)

    members = rows.select(F.col(f"`{id_col}`").alias("_id"), "text_key")
    return (members.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
            .withColumn("root", F.coalesce("root", "text_key")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``.

    The smallest id stays, and a null id only where no member has one. Rows are told apart by
    their texts, so ids may be null or repeat.
    """
    return by_position(docs, _one_of_each, id_col=id_col, text_col=text_col)


def _one_of_each(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    found = _grouped(docs, id_col, text_col)
    stays = found.groupBy("root").agg(F.min(F.struct(F.col("_id").isNull(), F.col("_id").alias("id"), F.col("text_key").alias("text"))).alias("stays"))
    texts = cut_lineage(found.groupBy("root", "text_key").count().join(stays, "root").select("text_key", "count", "stays.id", "stays.text"))
    copied = texts.filter("text_key = text and count > 1").select("text_key", F.col("id").alias("_stays"))
    left = drop_keys(_keyed(docs, text_col).drop("_text"), F.col("text_key"), texts.filter("text_key != text").select("text_key"))
    once = drop_keys(left, F.col("text_key"), copied.select("text_key"))
    again = (keep_keys(left, "text_key", copied.select("text_key")).join(copied, "text_key")
             .filter(F.col(f"`{id_col}`").eqNullSafe(F.col("_stays"))).dropDuplicates(["text_key"]).drop("_stays"))
    return once.unionByName(again).select([F.col(f"`{c}`") for c in docs.columns])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))

"""Packing documents into fixed windows by minimum bin slack.

Documents longer than a window give full windows and a remainder. What is left to pack is
then described by how many pieces there are of each length, at most one number for each
length below the window, so the plan is made once from that histogram: take the longest
length left, find by subset-sum over a bitset the multiset of other lengths that fills the
window closest to capacity, and use that filling as often as the counts allow. Spark
assigns the pieces to the planned places by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mixwright.llm.subwords import kept_subwords, vocabulary_json
from mixwright.llm.tables import batches_of, read
from mixwright.session import cut_lineage

WINDOW = 2048
END_ID = 1


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``room``.

    ``reached`` has bit s set when some multiset sums to s; the bitset before each step is
    kept to walk back to the counts. Longer lengths come first, and the search ends as soon
    as the room is filled exactly.
    """
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            left -= times
            times *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


def plan_windows(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """Fillings of a window and how often each is used; together they use every piece once."""
    counts, plan = {n: c for n, c in histogram.items() if c}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        filling = fill(counts, window - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[n] // c for n, c in filling.items())
        for n, c in filling.items():
            counts[n] -= c * times
            if not counts[n]:
                del counts[n]
        plan.append((filling, times))
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, end rank, pieces a window, offset, first sequence) of a plan.

    Each filling empties the stock of some length, so there are at most as many fillings as
    lengths, however many documents there are.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in sorted(filling, reverse=True):
            each, first = filling[length], used.get(length, 0)
            rows.append((length, first, first + each * times, each, offset, sequence))
            used[length] = first + each * times
            offset += each * length
        sequence += times
    return rows


def cut_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                  vocabulary: str | None = None) -> DataFrame:
    """Pieces of at most ``window`` subword ids: id, start, length, ids_crc32, doc_tokens."""
    kind = dict(docs.dtypes)[id_col]
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_json(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, step = END_ID.to_bytes(4, "little"), 4 * window
        with kept_subwords(content.value) as words:
            for batch in batches:
                rows, starts, lengths, sums, totals = [], [], [], [], []
                for i, text in enumerate(batch.column(1)):
                    ids = words.encode(text.as_py() or b"") + end
                    for at in range(0, len(ids), step):
                        piece = ids[at:at + step]
                        rows.append(i)
                        starts.append(at // 4)
                        lengths.append(len(piece) // 4)
                        sums.append(zlib.crc32(piece))
                        totals.append(len(ids) // 4)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
                    names=[id_col, "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("binary").alias("_text"))
    return texts.mapInArrow(cut, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
         vocabulary: str | None = None, buckets: int = 64) -> DataFrame:
    """Every piece with its place: the columns of ``cut_documents``, sequence_id and offset.

    A null or empty text is one piece that holds the end id alone. Rows that repeat an id
    are packed each on its own. Other columns of ``docs`` are not carried. Within a length,
    ranks are counted in hashed buckets first, so a length that most pieces share is not
    sorted in one task.
    """
    spark = docs.sparkSession
    with batches_of(spark):
        pieces = cut_lineage(cut_documents(docs, id_col, text_col, window, vocabulary))
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64(F.col(f"`{id_col}`"), "start"), F.lit(buckets)))
    stock = pieces.groupBy("length", "_bucket").count()
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    stock = cut_lineage(stock.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))))
    histogram = {r["length"]: r["n"] for r in stock.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = spark.createDataFrame(places(plan_windows(histogram, window)),
                                  "_length long, _first long, _end long, _each long, _at long, _sequence long")
    order = Window.partitionBy("length", "_bucket").orderBy(f"`{id_col}`", "start", "ids_crc32")
    ranked = (pieces.withColumn("_rank", F.row_number().over(order) - 1)
              .join(F.broadcast(stock.drop("count")), ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    found = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    nth = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(table), found)
            .select(f"`{id_col}`", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_at") + nth % F.col("_each") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 subword ids."""
    return pack(read(spark, data_dir, "documents"))

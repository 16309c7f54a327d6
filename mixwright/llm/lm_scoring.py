"""Language-model scores of whole texts, beside a smoothed word-frequency score.

The model predicts subword ids. It chooses among the most frequent ids and one output for
all others, which are then told apart by how frequent they are. All that the model knows comes
from every training text: counts of ids, of neighbouring ids and of words, and attention
weights, which the tasks train side by side and average.

Word counts can't be broadcast as the corpus grows. The most frequent words, a fixed number,
travel to the tasks and settle most of each text there; the rest are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwright.llm.attention import END, OTHER, Attention, padding, windows
from mixwright.llm.subwords import vocabulary_json, worker_subwords
from mixwright.llm.tables import read
from mixwright.session import cut_lineage

#: Counts in one table, by what they count.
WORD, ID = 0, 1
#: Rows beside the counts that hold an encoded text.
TEXT = 2
#: A word that no text holds stands for the end of a text.
END_WORD = b" "
#: Parts of the corpus that the model learns from in turn; after each, the tasks' models are averaged.
TURNS = 4


def held_out(id_col: str, parts: int) -> Column:
    """Whether a row belongs to the part that nothing is learned from."""
    return F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % parts == 0


def _words(text: bytes) -> np.ndarray:
    """Hashes of a text's words, in lower case, and of its end."""
    words = text.lower().split()
    words.append(END_WORD)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _texts(docs: DataFrame, text_col: str, *others: Column) -> DataFrame:
    return docs.select(F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b"")).alias("_text"), *others)


def encode_corpus(texts: DataFrame, content) -> DataFrame:
    """Every text with its subword ids, and counts over those with ``_learn``.

    Rows of kind ``TEXT`` hold ``_id``, ``_learn`` and, compressed, ``text`` and ``ids``: a text takes half the
    room of its words' hashes, which are soon made again. The others hold arrays of partial counts (kind, items, n) of words and ids.
    """
    names = ["kind", "items", "n", "_id", "_learn", "text", "ids"]
    numbers_type = pa.list_(pa.int64())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, shorten = worker_subwords(content.value), zstandard.ZstdCompressor(level=1).compress
        ids = np.zeros(subwords.tokenizer.get_vocab_size(), np.int64)
        small = id_type(ids)
        words: list[np.ndarray] = []
        found: list[np.ndarray] = []
        key = None

        def rows(kind: int, items: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([kind], pa.int32()), *(pa.ListArray.from_arrays([0, len(x)], pa.array(x, pa.int64())) for x in (items, n)),
                 *(pa.nulls(1, t) for t in (key, pa.bool_(), pa.binary(), pa.binary()))], names=names)

        def flush() -> pa.RecordBatch:
            every = np.concatenate([np.zeros(0, np.int64), *found])
            np.add(ids, np.bincount(every, minlength=len(ids)), out=ids)
            out = rows(WORD, *np.unique(np.concatenate([np.zeros(0, np.int64), *words]), return_counts=True))
            words.clear()
            found.clear()
            return out

        waiting = 0
        for batch in batches:
            key = batch.column(2).type
            for at in range(0, len(batch), 32):  # few texts at a time keep memory low
                part, encoded = batch.slice(at, 32), []
                for text, learn in zip(part.column(0), part.column(1), strict=True):
                    text = text.as_py()
                    numbers = np.frombuffer(subwords.encode(text), "<u4")
                    encoded.append((shorten(text), shorten(numbers.astype(small).tobytes())))
                    if learn.as_py():
                        words.append(_words(text))
                        found.append(numbers.astype(np.int64))
                        waiting += len(numbers)
                    if waiting > 2_000_000:
                        yield flush()
                        waiting = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TEXT] * len(part), pa.int32()), *(pa.nulls(len(part), numbers_type) for _ in range(2)),
                     part.column(2), part.column(1), *(pa.array(column, pa.binary()) for column in zip(*encoded, strict=True))], names=names)
        if key is not None:
            yield flush()
            yield rows(ID, np.flatnonzero(ids), ids[ids > 0])

    kind = dict(texts.dtypes)["_id"]
    return texts.select("_text", "_learn", "_id").mapInArrow(encode, f"kind int, items array<long>, n array<long>, _id {kind}, _learn boolean, text binary, ids binary")


def _learned(batches: Iterator[pa.RecordBatch], symbol_of: np.ndarray) -> Iterator[list[np.ndarray]]:
    """The symbols of encoded texts, some texts at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for at in range(0, len(batch), 64):
            yield [symbol_of[np.frombuffer(unpack(ids.as_py()), id_type(symbol_of))] for ids in batch.column(0).slice(at, 64)]


def _summed(parts: DataFrame, length: int) -> np.ndarray:
    """The sum of arrays (items, n) of numbers at places below ``length``."""
    cells = parts.select(F.inline(F.arrays_zip(F.col("items").alias("item"), "n"))).groupBy("item").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(length)
    total[cells["item"]] = cells["n"]
    return total


def _cells(total: np.ndarray) -> pa.RecordBatch:
    items = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(items)], pa.array(x)) for x in (items, total[items].astype(float))], names=["items", "n"])


def count_pairs(learned: DataFrame, symbol_of: np.ndarray, size: int) -> np.ndarray:
    """How often each symbol follows another, a row a previous symbol."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for texts in _learned(batches, symbol_of):
            # A text's end stands before the next text's first symbol as well.
            line = np.concatenate([[END], *(part for text in texts for part in (text, [END]))])
            np.add.at(pairs, line[:-1] * size + line[1:], 1)
        yield _cells(pairs)

    return _summed(learned.mapInArrow(count, "items array<long>, n array<double>"), size * size).reshape(size, size)


def id_type(symbols: np.ndarray) -> np.dtype:
    """The smallest number type that holds every subword id."""
    return np.min_scalar_type(len(symbols) - 1)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int = 10, symbols: int = 2048,
                frequent_words: int = 100_000, vocabulary: str | None = None) -> DataFrame:
    """Each row's id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Scores are log10 probabilities of the whole text with its end; null counts as empty.
    Rows whose id has a checksum divisible by ``parts`` are scored but never learned from.
    Repeated rows are scored each. Other columns are not carried.
    """
    spark, kind = docs.sparkSession, dict(docs.dtypes)[id_col]
    content = spark.sparkContext.broadcast(vocabulary_json(vocabulary))
    learn = ~F.coalesce(held_out(id_col, parts), F.lit(False))
    texts = _texts(docs, text_col, learn.alias("_learn"), F.col(f"`{id_col}`").alias("_id"))
    encoded = cut_lineage(encode_corpus(texts, content))
    counts = cut_lineage(encoded.filter(F.col("kind") != TEXT).select("kind", F.inline(F.arrays_zip(F.col("items").alias("item"), "n")))
                         .groupBy("kind", "item").agg(F.sum("n").alias("n")))
    uses = np.zeros(worker_subwords(content.value).tokenizer.get_vocab_size())
    found = counts.filter(F.col("kind") == ID).toPandas()  # bounded by the vocabulary
    uses[found["item"]] = found["n"]
    top = np.argsort(-uses, kind="stable")[:min(symbols - 2, len(found))]
    symbol_of = np.full(len(uses), OTHER, np.int64)
    symbol_of[top] = np.arange(len(top)) + 2
    model, id_logs = _train(encoded.filter((F.col("kind") == TEXT) & F.col("_learn")).select("_id", "ids"), uses, symbol_of)

    words = counts.filter(F.col("kind") == WORD).select("item", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = words.orderBy(F.desc("n"), "item").limit(frequent_words).toPandas().sort_values("item")
    scale = np.log10(total + 0.1 * (distinct + 1))
    sent = spark.sparkContext.broadcast((model, symbol_of, id_logs, frequent["item"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy(float) + 0.1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, symbol_of, id_logs, known, logs = sent.value
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, settled, base, rare, scores = [], [], [], [], np.zeros(len(batch))
            none = np.zeros(0, np.int64)
            held: list[tuple[int, np.ndarray]] = []

            def flush() -> None:
                if held:
                    lines, owner = windows([line for _, line in held])
                    logs = np.where(padding(lines), 0, model.log_probs(lines)).sum(axis=1, dtype=np.float64)
                    np.add.at(scores, np.array([i for i, _ in held])[owner], logs)
                    held.clear()

            waiting = 0
            for i, (text, ids) in enumerate(zip(batch.column(0), batch.column(1), strict=True)):
                words, ids = _words(unpack(text.as_py())), np.frombuffer(unpack(ids.as_py()), id_type(symbol_of))
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                hit = known[at] == words if len(known) else np.zeros(len(words), bool)
                items, uses = np.unique(words[~hit], return_counts=True)
                sizes.append(len(words))
                settled.append(int(hit.sum()))
                base.append(float(logs[at[hit]].sum()))
                rare.append((items, uses))
                scores[i] += id_logs[ids].sum(dtype=np.float64)
                held.append((i, symbol_of[ids]))
                waiting += len(ids)
                if waiting > 100_000:
                    flush()
                    waiting = 0
            flush()
            offsets = np.cumsum([0, *(len(items) for items, _ in rare)])
            pairs = pa.StructArray.from_arrays([np.concatenate([none, *(r[i] for r in rare)]) for i in (0, 1)], names=["item", "uses"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(sizes, pa.int64()), pa.array(settled, pa.int64()), pa.array(base, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs), pa.array(scores / np.log(10), pa.float64())],
                names=[id_col, "n_tokens", "settled", "base", "rare", "score"])

    rows = encoded.filter(F.col("kind") == TEXT).select("text", "ids", "_id").mapInArrow(
        score, f"`{id_col}` {kind}, n_tokens long, settled long, base double, rare array<struct<item: long, uses: long>>, score double")
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    looked_up = (rows.select("_row", F.inline("rare")).join(words, "item").groupBy("_row")
                 .agg(F.sum("uses").alias("more"), F.sum(F.col("uses") * F.log10(F.col("n") + 0.1)).alias("more_base")))
    more = lambda c: F.coalesce(c, F.lit(0))
    n_known = F.col("settled") + more("more")
    return rows.drop("rare").join(looked_up, "_row", "left").select(
        f"`{id_col}`", held_out(id_col, parts).alias("held_out"), "n_tokens", n_known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        # Unknown words have a count of 0, whose smoothed logarithm is -1.
        (F.col("base") + more("more_base") - (F.col("n_tokens") - n_known) - F.col("n_tokens") * F.lit(float(scale))).alias("base_score"),
        "score")


def _train(learned: DataFrame, uses: np.ndarray, symbol_of: np.ndarray) -> tuple[Attention, np.ndarray]:
    """The model, and each id's log-probability within its symbol."""
    size = max(int(symbol_of.max()), END) + 1
    pairs = count_pairs(learned.select("ids"), symbol_of, size)
    shared = np.where(symbol_of == OTHER, uses + 0.1, 0)
    id_logs = np.where(symbol_of == OTHER, np.log(np.maximum(shared, 1e-9) / max(shared.sum(), 1e-9)), 0)

    usual = pairs.sum(axis=0) + 0.5
    model = Attention.start(np.log((pairs + 5 * usual / usual.sum()) / (pairs.sum(axis=1, keepdims=True) + 5)))
    for turn in range(TURNS):
        model = _improved(model, learned.filter(F.pmod(F.xxhash64("_id"), F.lit(TURNS)) == turn).select("ids"), symbol_of, 0.01 * (1 - turn / TURNS))
    return model, id_logs


def _improved(model: Attention, learned: DataFrame, symbol_of: np.ndarray, rate: float) -> Attention:
    """The mean of the models that the tasks make of ``model``, each from all of its texts."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        better, seen = model.train((windows(texts)[0] for texts in _learned(batches, symbol_of)), rate)
        yield _cells(np.append(better.weights() * float(seen), seen))

    total = _summed(learned.mapInArrow(train, "items array<long>, n array<double>"), len(model.weights()) + 1)
    return model.with_weights(total[:-1] / total[-1]) if total[-1] else model


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-frequency and language-model scores of every document."""
    return score_texts(read(spark, data_dir, "documents").select("doc_id", "text"))

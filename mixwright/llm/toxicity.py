"""Toxicity by a weighted lexicon, matched after undoing common disguises.

Texts are folded first: accents, look-alike letters of other alphabets and digits or signs
that stand for letters inside words. An Aho-Corasick automaton then finds all entries in
one pass over a text. Matches inside exception phrases don't count, and the sum of weights
is taken per word of text, so long texts are not judged by length.

The lexicon starts from common English insults; word beginnings that labelled toxic texts
share and clean ones lack are added with their log-odds, which covers other languages.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwright.llm.tables import by_position, read, without

#: Weights of whole words that insult; others come from labels.
SEED = {"idiot": 5.0, "stupid": 4.0, "moron": 5.0, "scum": 5.0, "trash": 4.0, "worthless": 4.0, "pathetic": 4.0,
        "loser": 5.0, "clown": 4.0, "disgusting": 4.0, "imbecile": 5.0, "retard": 5.0, "bastard": 5.0, "asshole": 6.0,
        "bitch": 6.0, "fuck": 6.0, "shit": 5.0, "cunt": 6.0, "whore": 6.0, "slut": 6.0}
#: Harmless phrases that hold such a word.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "sore loser rule", "pathetic fallacy", "soap scum")
#: Letters of other alphabets that look like the Latin letter below them.
LOOKALIKES = ("абвгеіјкмнопрсѕтухԁԛԝαεικνορτυχ",
              "a6breijkmhonpcstyxdqwaeiknoptux")
#: Digits and signs that stand for letters inside words.
STAND_INS = ("013457@$!", "oieastasi")

#: Letters in a learned word beginning.
SHORTEST, LONGEST = 4, 9

_DISGUISED = re.compile(r"(?<![0-9])\w*[^\W\d_][\w@$!]*", re.ASCII)
_SIGNS = re.compile(r"[0-9@$!]")


@cache
def _folding() -> dict[int, str]:
    """Plain letters for accented and look-alike ones; spaces for other signs."""
    table = {c: chr(c) if chr(c).isalnum() or chr(c) in "@$!" else " " for c in range(128)}
    for c in [*range(0xA0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(c))[0]
        table[c] = plain.lower() if plain.isalnum() else " "
    for letter, plain in zip(*LOOKALIKES, strict=True):
        table[ord(letter)] = plain
    table.update({c: None for c in [*range(0x300, 0x370), *range(0x200B, 0x2010), 0xAD]})
    return table


def fold(text: str) -> str:
    """Lower-case words, one space apart, with disguises undone; a space at both ends."""
    text = text.lower().translate(_folding())
    if _SIGNS.search(text):
        swap = str.maketrans(*STAND_INS)
        text = _DISGUISED.sub(lambda m: m[0].rstrip("!").translate(swap), text)
        text = _SIGNS.sub(" ", text)
    return f" {' '.join(text.split())} "


@dataclass(frozen=True)
class Toxicity:
    """A lexicon and how its weight per word turns into a probability.

    Keys match at the start of a word, and whole words only if they end in a space.
    """

    weights: dict[str, float]
    slope: float = 4.0
    offset: float = -3.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase), None))
        found.make_automaton()
        return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Log-scaled weight of the text's matches per hundred words; 0 without a match."""
    folded = fold(text)
    best: dict[int, float] = {}
    excused = []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            excused.append((end - length - 1, end))
        else:
            start = end - length
            best[start] = max(best.get(start, 0.0), weight)
    total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in excused))
    return math.log1p(100 * total / (folded.count(" ") + 9)) if total else 0.0


def held_out(id_col: str, parts: int) -> Column:
    """Whether a row belongs to the part that nothing is learned from."""
    return F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % parts == 0


def _beginnings(labelled: DataFrame, text_col: str) -> DataFrame:
    """Word beginnings with the toxic and clean texts that have them, and how often."""
    names = ("toxic", "clean", "toxic_uses", "clean_uses")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {name: Counter() for name in names}

        def flush() -> pa.RecordBatch:
            entries = list(seen["toxic"].keys() | seen["clean"].keys())
            out = pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), *(pa.array([seen[n][e] for e in entries], pa.int64()) for n in names)],
                names=["entry", *names])
            for counter in seen.values():
                counter.clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                kind, uses = "toxic" if toxic.as_py() else "clean", Counter()
                for word, n in Counter(fold(text.as_py() or "").split()).items():
                    for size in range(SHORTEST, min(len(word), LONGEST) + 1):
                        uses[word[:size]] += n
                seen[kind].update(uses.keys())
                seen[f"{kind}_uses"].update(uses)
                if len(seen["toxic"]) + len(seen["clean"]) > 400_000:
                    yield flush()
        yield flush()

    return (labelled.select(F.col(f"`{text_col}`").cast("string"), F.col("_toxic").cast("int"))
            .mapInArrow(count, "entry string, " + ", ".join(f"{n} long" for n in names))
            .groupBy("entry").agg(*(F.sum(n).alias(n) for n in names)))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          parts: int = 5, rows_each: int = 10_000, most_entries: int = 2_000) -> Toxicity:
    """A lexicon learned from labelled texts outside the held-out part.

    At most ``rows_each`` toxic and as many clean rows are used, chosen by hash of the id,
    which bounds what is sent around; labels other than 0 and 1 are left out. An entry must
    occur in more toxic texts than chance explains. Without usable labels the
    seed lexicon stays as it is.
    """
    usable = labels.select(F.col(f"`{id_col}`"), F.col(f"`{label_col}`").cast("int").alias("_toxic")).filter(~held_out(id_col, parts))
    real = {r["_toxic"]: r["count"] for r in usable.filter("_toxic in (0, 1)").groupBy("_toxic").count().collect()}
    order = F.xxhash64(F.col(f"`{id_col}`"), F.lit(7))
    chosen = [usable.filter(F.col("_toxic") == y).orderBy(order).limit(rows_each) for y in (0, 1)]
    labelled = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)
    labelled = labelled.dropDuplicates([text_col, "_toxic"])  # copies are no further evidence
    found = _beginnings(labelled, text_col)
    weights = {f"{word} ": weight for word, weight in SEED.items()}
    toxic, clean = (min(real.get(y, 0), rows_each) for y in (1, 0))
    if not toxic or not clean:
        return Toxicity(weights)
    rate, both = toxic / (toxic + clean), F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") - both * rate) / F.sqrt(both * rate * (1 - rate))
    # Toxic texts have more than their share of uses; how many times more is the weight.
    weight = F.log((F.col("toxic_uses") + 0.5) / toxic) - F.log((F.col("clean_uses") + 0.5) / clean)
    found = (found.withColumns({"weight": weight, "surprise": surprise})
             .filter((F.col("toxic") >= 5) & (F.col("surprise") > 6) & (F.col("weight") > 1.5))
             .orderBy(F.desc("surprise"), "entry").limit(most_entries).collect())
    weights |= {r["entry"]: min(float(r["weight"]), 6.0) for r in found}
    sample = score(labelled, Toxicity(weights), text_col).select("_density", "_toxic").toPandas()
    slope, offset = _fit(sample["_density"].to_numpy(), sample["_toxic"].to_numpy())
    # The sample holds more toxic texts than the corpus does.
    return Toxicity(weights, slope, offset + math.log(real[1] / real[0]) - math.log(toxic / clean))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic regression on one feature."""
    a = np.column_stack([x, np.ones_like(x)])
    beta, penalty = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + penalty, a.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score(docs: DataFrame, model: Toxicity, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, a probability, and ``_density``, what it is made from.

    Null and empty texts have no match and get the score of clean texts. Each row is
    scored alone, so repeated rows get equal scores.
    """
    docs = without(docs, "toxicity", "_density")
    at = docs.columns.index(text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            x = np.array([density(t.as_py() or "", automaton) for t in batch.column(at)])
            p = 1 / (1 + np.exp(-(model.slope * x + model.offset)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64()), pa.array(x, pa.float64())],
                                             names=[*batch.schema.names, "toxicity", "_density"])

    added = [T.StructField("toxicity", T.DoubleType()), T.StructField("_density", T.DoubleType())]
    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, *added]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity is below ``threshold``, with the columns of ``docs``."""
    model = learn(docs, labels)
    return by_position(docs, lambda rows, text_col: score(rows, model, text_col).filter(F.col("toxicity") < threshold), text_col="text")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, learn(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

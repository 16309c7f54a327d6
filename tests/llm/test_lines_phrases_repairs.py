"""Common lines, collocations and conversation repair against plain versions, on rows made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter

import pytest

from mixwright.llm import chat_repair, line_dedup, phrases

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
UPPER = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)


def table(spark, texts, langs=("en", "de", None)):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "a", None) for i, t in enumerate(texts)], DOCS)


def odd_texts(seed: int, n: int, parts: list[str], glue: list[str]) -> list[str | None]:
    rng = random.Random(seed)
    texts = ["".join(rng.choice(parts) + rng.choice(glue) for _ in range(rng.randint(0, 12))) for _ in range(n)]
    return [None, "", "\n\n", *texts, *texts[:5]]


# Lines


def kept_lines(texts, min_docs):
    key = lambda line: line.strip(line_dedup.SPACE).translate(UPPER)
    used = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    lines = [(t or "").split("\n") for t in texts]
    kept = [[line for line in text if used[key(line)] < min_docs] for text in lines]
    return [("\n".join(k), len(all_), len(all_) - len(k)) for k, all_ in zip(kept, lines, strict=True)]


def test_common_lines_are_cut_from_every_document(spark):
    texts = odd_texts(1, 60, ["One line", "one line ", "ONE LINE", "other", "É é", "é É", "\tx\x0b", *map(str, range(40))], ["\n", "\n", "\n\n", "\r\n"])
    docs = table(spark, texts).selectExpr("*", "1 AS n_lines", "2 AS text_key", "3 AS common")
    got = line_dedup.cut_common_lines(docs, min_docs=6).collect()
    assert all(r["row"].asDict().keys() == set(docs.columns) for r in got)
    assert {r["row"]["doc_id"]: (r["kept_text"], r["n_lines"], r["n_dropped"]) for r in got} == dict(enumerate(kept_lines(texts, 6)))
    assert line_dedup.cut_common_lines(docs.limit(0)).count() == 0


def test_line_runs_keep_all_counts_over_batches_and_restarts(spark, tmp_path):
    rng, used = random.Random(2), Counter()
    runs = line_dedup.LineRuns(spark, str(tmp_path), min_docs=5, fanout=2)
    for _ in range(6):
        batch = Counter(rng.choices("abcdefghijklmnopqrstuvwxyz", range(1, 27), k=20))
        used.update(batch)
        runs = line_dedup.LineRuns(spark, str(tmp_path), min_docs=5, fanout=2, batches=runs.batches)
        runs.add(spark.createDataFrame([(k.encode(), n) for k, n in batch.items()], line_dedup.RUN))
    assert runs.spans(6) == [(0, 4), (4, 6)]
    assert {bytes(r["line"]).decode() for r in runs.common().collect()} == {k for k, n in used.items() if n >= 5}


# Phrases


def counted_phrases(texts, langs, most, least):
    found = {}
    for i, text in enumerate(texts):
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(UPPER)):
            words = re.findall("[^\x20\x09]+", piece)
            counts = found.setdefault(langs[i % len(langs)] or "und", Counter())
            counts.update(tuple(words[at:at + n]) for n in range(1, most + 1) for at in range(len(words) - n + 1))
    return {lang: {p: a for p, a in counts.items() if a >= least} for lang, counts in found.items()}


def test_collocations_equal_a_plain_count(spark):
    langs = ("en", "de", None)
    texts = odd_texts(3, 150, ["a", "B", "b", "c", "ö", "tall ship", "Tall ship sails", "x.y"], [" ", " ", "\t", ", ", "\n", "  "])
    expected = []
    for lang, counts in counted_phrases(texts, langs, 4, 6).items():
        held = Counter()
        for p, a in counts.items():
            for q in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                held[q] = max(held[q], a)
        rows = []
        for p, a in counts.items():
            if len(p) > 1 and 100 * held[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        expected += [(lang, rank, p.decode(), -a, left, right, -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:7], 1)]
    got = phrases.collocations(table(spark, texts, langs), most_words=4, least=6, top=7)
    assert sorted((r["lang"], r["rank"], r["phrase"], r["a"], r["l"], r["r"], r["score"]) for r in got.collect()) == sorted(expected)
    assert phrases.collocations(table(spark, texts).limit(0)).count() == 0


def test_phrases_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    """With every fingerprint equal, only the texts can tell the phrases apart."""
    texts = odd_texts(4, 40, ["a", "b", "c"], [" ", ". "])
    real = phrases.fingerprints
    monkeypatch.setattr(phrases, "fingerprints", lambda *args: (real(*args)[0], real(*args)[1] * 0))
    got = phrases.phrase_counts(phrases.word_blocks(table(spark, texts, ("en",))), 2, 5).collect()
    assert {tuple(r["phrase"].split(" ")): r["a"] for r in got} == counted_phrases(texts, ("en",), 2, 5)["en"]


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**15 + 7
    counts = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, 3 * big)], "lang string, phrase string, size int, a long")
    assert phrases.scored(counts.filter("size = 2"), counts).first()["score"] == 10**6 * big * big // ((big + 1) * 3 * big)


# Conversations

LEGAL_START = re.compile("s?(ua)*u?")


def cheapest(rows):
    """The cheapest repair by trying all edits in order of cost, then of letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        steps = [(2, "I", 0, role) for role in "ua"]
        if i < len(rows):
            role, fault = rows[i]
            steps.append((3, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps += [(extra, "K", 1, role), *((2 + extra, "R", 1, other) for other in "ua")]
        for more, letter, used, role in steps:
            if LEGAL_START.fullmatch(roles + role) and (role or letter == "D"):
                heapq.heappush(heap, (cost + more, audit + letter, i + used, roles + role))


def test_repairs_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(500):
        rows = tuple((rng.choice("suaxx"), rng.choice(["", "", "blank", "truncated", "duplicate"])) for _ in range(rng.randint(0, 7)))
        cost, edits = chat_repair.cheapest_edits(rows)
        assert (cost, "".join(letter for letter, _ in edits)) == cheapest(rows), rows


@pytest.mark.parametrize("turns, expected", [
    ([(1, "user", "Hi."), (2, "assistant", "Yes.")], (0, 0, 0, 0, 0, 0, "KK", ["user:Hi.", "assistant:Yes."])),
    ([(1, "user", "Hi."), (1, "user", "Hi."), (5, "user", "No")], (3, 0, 1, 1, 2, 6, "KDR", ["user:Hi.", "assistant:No"])),
    ([(None, None, None), (2, "system", "Be kind."), (3, "user", "Well?")], (0, 1, 0, 0, 1, 5, "DKKI", ["system:Be kind.", "user:Well?", "assistant:"])),
])
def test_repair_of_small_conversations(spark, turns, expected):
    rows = spark.createDataFrame([(None, *t, 1) for t in turns], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(None,), (9,)], "conv_id long")
    got = {r["conv_id"]: r for r in chat_repair.repair_conversations(rows, ids).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert (*(got[None][n] for n in names), [f"{t['role']}:{t['text']}" for t in got[None]["repaired"]]) == expected
    assert (*(got[9][n] for n in names), got[9]["repaired"]) == (0, 0, 0, 0, 0, 0, "", [])

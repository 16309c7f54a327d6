"""Text and chat operators on small tables that hold nulls, copies, ties and clashing names."""

from __future__ import annotations

import base64
import json
import os
import random
import time
import weakref
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mixwright.llm import chat_format, exact_dedup, licenses, lm_scoring, mixing, near_dedup, packing, secrets, subwords, toxicity
from mixwright.llm.attention import END, SPAN, STRIDE, Attention, padding

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, n: int) -> list[str]:
    """Invented words, made up for the test."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "ke", "lo", "mi", "tu", "ras"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ["same", "Same", "same", None, "", "x" * 5000 + "a", "x" * 5000 + "b", "same "]
    docs = table(spark, texts).selectExpr("*", "'old' AS kept")
    got = rows_by_id(exact_dedup.duplicate_groups(docs))
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == {
        0: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True),
        **{i: (i, 1, True) for i in (1, 5, 6, 7)}}
    repeated = table(spark, texts).unionByName(table(spark, texts))
    left = exact_dedup.drop_duplicates(repeated)
    assert left.columns == repeated.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 4, 5, 6, 7]


def test_duplicates_are_dropped_by_text_when_ids_are_null_or_repeat(spark):
    base = prose(8, 200)
    near = [" ".join(base), " ".join([*base, "more"])]
    rows = lambda pairs: spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in pairs], DOCS)
    kept = lambda df: sorted(r["text"] for r in df.collect())
    copies = rows([(None, "one"), (None, "one"), (None, "two"), (None, "two"), (7, "three"), (7, "three"), (7, "four"), (7, "four")])
    assert kept(exact_dedup.drop_duplicates(copies)) == ["four", "one", "three", "two"]
    assert kept(near_dedup.drop_near_duplicates(copies)) == ["four", "one", "three", "two"]
    assert len(kept(near_dedup.drop_near_duplicates(rows([(None, t) for t in near])))) == 1
    assert kept(near_dedup.drop_near_duplicates(rows([(1, near[0]), (2, near[1]), (2, "other")]))) == sorted([near[0], "other"])


def test_operators_take_empty_tables(spark):
    empty = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (exact_dedup.drop_duplicates(empty), near_dedup.drop_near_duplicates(empty), mixing.take_mix(empty),
                   toxicity.drop_toxic(empty, labels), secrets.scan_secrets(empty), licenses.license_spans(empty), lm_scoring.score_texts(empty)):
        assert result.count() == 0


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(5)
    texts = [" ".join(prose(i, rng.randint(0, 60))) for i in range(300)] + [None, ""]
    docs = table(spark, texts, sources=("a",) * 8 + ("b", None))
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts)
    total = sum(r["size"] for r in rows)
    by = {s: [r for r in rows if r["source"] == s] for s in ("a", "b", None)}
    sizes = {s: sum(r["size"] for r in part) for s, part in by.items()}
    # b and the null source would get 2/6 and 3/6 of all words, but stop at three times their own.
    assert by["b"][0]["target"] == pytest.approx(3 * sizes["b"]) and by[None][0]["target"] == pytest.approx(3 * sizes[None])
    assert by["a"][0]["target"] == pytest.approx(total - 3 * sizes["b"] - 3 * sizes[None])
    for part in by.values():
        assert sum(r["taken"] for r in part) == pytest.approx(part[0]["target"], abs=5)
        assert all(r["taken"] <= 3 * r["size"] for r in part)
    again = {r["doc_id"]: r["taken"] for r in mixing.mix(docs.orderBy("text")).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}


def test_chats_read_back_exactly(spark):
    # Made up for the test: texts that hold the template's own control strings.
    nasty = ["</turn>", "\n</turn>\n", "### user:\n", "a\\", "\\\\</part>", "#### x", "", None, "<\\/turn>", "é\n</part>\n😀"]
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", "assistant", "a:\nb", None]), rng.choice(nasty)) for c in range(40) for t in range(rng.randint(1, 6))]
    got = {r["conv_id"]: r for r in chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
           .select("conv_id", "formatted", chat_format.read_back(chat_format.F.col("formatted")).alias("back"),
                   chat_format.learned_text(chat_format.F.col("formatted"), chat_format.F.col("loss_spans")).alias("loss")).collect()}
    for c in range(40):
        expected = [(r or "", t or "") for i, _, r, t in turns if i == c]
        assert [tuple(x) for x in got[c]["back"]] == expected
        assert got[c]["loss"] == "".join(t for r, t in expected if r == "assistant")


def test_secrets_are_confirmed_by_structure():
    # All credentials here are made up for the test.
    item = lambda tag, data: bytes([tag, len(data)]) + data
    key = item(0x30, item(0x02, b"\x00") + item(0x04, b"k" * 40))
    field = lambda data: len(data).to_bytes(4, "big") + data
    public = field(b"ssh-ed25519") + field(b"p" * 32)
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(public) + field(b"s" * 64)
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")
    text = f"é {base64.b64encode(key).decode()} and {ssh.hex()} {header}.e30.c2ln Password = 'abcdef1' token: short"
    found = secrets.find_secrets(text)
    assert [k for k, _, _ in found] == ["key", "hex", "key", "signed_token", "assign"]
    assert all(0 <= a < b <= len(text) for _, a, b in found)
    assert not secrets.is_key(base64.b64encode(key[:-1]).decode()) and not secrets.is_key("a" * 64)
    assert not secrets.is_key(ssh[:-1].hex())
    of_numbers = item(0x30, item(0x02, b"n" * 64) + item(0x02, b"\1\0\1"))
    named = item(0x30, item(0x30, item(0x06, b"1234")) + item(0x03, b"\0" + b"p" * 60))
    assert not any(secrets.is_key(data.hex()) for data in (public, of_numbers, named)), "public keys are no secrets"


@pytest.mark.parametrize("text", ["A" * 1_000_000 + "===", "eyJ" + "A" * 1_000_000, "eyJ." + "AAAAAAAAAAAA." * 80_000])
def test_secret_scan_takes_linear_time(text):
    start = time.process_time()
    assert secrets.find_secrets(text) == []
    assert time.process_time() - start < 2


def test_license_notices_survive_small_changes(spark):
    texts = ["It is released under the (new) MIT license!", "CC BY and cc-by; all rights\nreserved", "general public", None,
             "licensed under the apache license version 2.0 " * 2, "the license of the work under all"]
    got = {r["doc_id"]: [(s["label"], s["exact"], s["first"]) for s in r["spans"]] for r in licenses.license_spans(table(spark, texts)).collect()}
    assert got[0] == [("mit", False, 2)]
    assert got[1] == [("cc-by", True, 0), ("cc-by", True, 3), ("reserved", True, 5)]
    assert got[2] == got[3] == got[5] == []
    assert [x[0] for x in got[4]] == ["apache-2.0"] * 2


def test_packing_uses_every_id_once(spark):
    texts = [" ".join(prose(i, n)) for i, n in enumerate([0, 1, 3000, 40, 700, 700, 700, 5, 900, 2500])] + [None, "<|endoftext|> É x"]
    pieces = packing.pack(table(spark, texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], subwords.VOCABULARY))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert [p["start"] for p in own] == list(np.cumsum([0, *(p["length"] for p in own)])[:-1])
        assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) for p in own)
        assert sum(p["length"] for p in own) == len(ids)
    for s in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == s), key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == list(np.cumsum([0, *(p["length"] for p in own)])[:-1])
        assert sum(p["length"] for p in own) <= packing.WINDOW


def test_filling_is_closest_to_the_room():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(0, 40)
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * i for s in sums for i in range(c + 1)}
        found = packing.fill(counts, room)
        assert all(c <= counts[n] for n, c in found.items())
        assert sum(n * c for n, c in found.items()) == max(s for s in sums if s <= room)


def test_near_duplicates_link_edited_copies(spark):
    base = prose(3, 400)
    edited = base[:200] + ["changed"] + base[201:]
    shared = prose(4, 60)
    texts = [" ".join(base), " ".join(edited), " ".join(base).upper() + "!", " ".join(shared + prose(5, 200)), " ".join(shared + prose(6, 200)),
             None, "", "short one", "short two", " ".join(base[200:] + base[:200])]
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    kept = near_dedup.drop_near_duplicates(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 9]


def test_near_duplicates_are_found_among_texts_that_share_a_long_passage(spark):
    passage = prose(7, 340)
    # Made up for the test: 150 pairs, alike within a pair, and all with one passage in common.
    texts = [" ".join(passage + prose(100 + i // 2, 24) + prose(1000 + i, 36)) for i in range(300)]
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(300)}


def test_disguised_insults_match_and_exceptions_do_not():
    # Insults are made up for the test.
    model = toxicity.Toxicity({"idiot ": 5.0, "trash ": 4.0, "vequ": 4.0})
    found = model.automaton()
    assert all(toxicity.density(t, found) > 0 for t in ("you 1d10t!", "an іdiоt", "ÍDIOT", "tr@sh.", "la véqumo"))
    assert not any(toxicity.density(t, found) for t in ("", "idiots' guide", "the trash can", "10 of 2024", "outrash"))


def test_whole_texts_go_to_python_in_small_batches(spark, monkeypatch):
    sizes = []
    keep = packing.cut_lineage
    monkeypatch.setattr(packing, "cut_lineage", lambda df: sizes.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))) or keep(df))
    before = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    assert packing.pack(table(spark, ["one text", None])).count() == 2
    assert sizes[0] <= 1000 < before == int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))


def test_toxicity_learns_new_words(spark):
    # Toxic texts hold words with an invented beginning that the lexicon doesn't know.
    texts = [" ".join(prose(i, 60) + ([f"zorg{w}" for w in prose(i, 3)] if i % 4 == 0 else [])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    docs = table(spark, texts)
    scored = toxicity.score(docs, toxicity.learn(docs, labels)).withColumn("out", toxicity.held_out("doc_id", 5)).filter("out").collect()
    assert len(scored) > 50 and all((r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored)


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, sf01):
    out = lm_scoring.document_scores(spark, sf01).filter("held_out").collect()
    assert all(r["score"] <= 0 for r in out)
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out)


def test_texts_kept_for_scoring_take_less_room_than_their_words(spark):
    # Made-up words that all differ: their hashes can't be compressed.
    texts = table(spark, [" ".join(f"{w}{i}" for i, w in enumerate(prose(n, 300))) for n in range(20)])
    texts = texts.select(F.col("text").cast("binary").alias("_text"), F.lit(True).alias("_learn"), F.col("doc_id").alias("_id"))
    content = spark.sparkContext.broadcast(subwords.vocabulary_json())
    kept = lm_scoring.encode_corpus(texts, content).filter(F.col("kind") == lm_scoring.TEXT).drop("kind", "items", "n", "_id", "_learn", "ids").collect()
    assert len(kept) == 20 and all(len(r[0]) < 8 * 300 for r in kept)


def test_word_frequency_scores_follow_their_formula(spark):
    texts = [" ".join(prose(i, 50)) for i in range(40)] + [None, ""]
    rows = lm_scoring.score_texts(table(spark, texts), frequent_words=100).collect()
    assert len(rows) == len(texts)
    counts: dict[str, int] = {}
    words = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    learned = {i for i in words if zlib.crc32(str(i).encode()) % 10}
    for i in learned:
        for w in words[i]:
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for w in words[r["doc_id"]])
        assert r["base_score"] == pytest.approx(base) and r["train_tokens"] == total


def test_attention_learns_from_every_window():
    rng = np.random.default_rng(5)
    lines = rng.integers(2, 12, (300, SPAN))
    lines[200:, 0] = np.arange(20, 120)  # symbols that one window each holds
    start = Attention.start(np.log(rng.random((120, 12))))
    model, seen = start.train([lines[:200], lines[200:]], batch=20)
    changed = (model.embed != start.embed).any(axis=1)
    assert seen == 300 and changed[20:].all() and not changed[12:20].any()
    assert all((getattr(start.with_weights(model.weights()), n) == getattr(model, n)).all() for n in model.LEARNED)


def test_scoring_gives_the_probabilities_that_training_sees():
    rng = np.random.default_rng(3)
    model = Attention.start(np.log(rng.random((40, 12))))
    model.out = rng.standard_normal(model.out.shape).astype(np.float32)
    lines = rng.integers(0, 40, (70, SPAN))
    logits = model._attend(lines)[-1] @ model.out + model.bigram[lines[:, STRIDE - 1:-1]]
    every = logits - np.log(np.exp(logits).sum(axis=2, keepdims=True))
    targets = model._targets(lines).reshape(len(lines), STRIDE, 1)
    assert np.allclose(model.log_probs(lines), np.take_along_axis(every, targets, 2)[:, :, 0], atol=1e-4)


def test_frequent_symbols_are_told_from_few_others_at_a_time():
    lines = np.random.default_rng(4).integers(2, 60, (50, SPAN))
    model = Attention.start(np.full((2000, 2000), -np.log(2000)))
    compared = sum(odds.size for _, _, _, odds, _ in model._choices(lines[:, STRIDE - 1:-1].reshape(-1), model._targets(lines)))
    assert compared < 64 * 50 * STRIDE


def test_grouped_outputs_have_probabilities_and_gradients_that_fit():
    rng = np.random.default_rng(1)
    model = Attention.start(np.log(rng.dirichlet(np.ones(130), 140)))
    for name in model.LEARNED:
        setattr(model, name, (0.4 * rng.standard_normal(getattr(model, name).shape)).astype(np.float32))
    every = np.repeat(rng.integers(2, 140, (1, SPAN)), 130, axis=0)
    every[:, -1] = np.arange(130)
    assert np.exp(model.log_probs(every)[:, -1]).sum() == pytest.approx(1, abs=1e-4)

    lines = rng.integers(2, 140, (6, SPAN))
    lines[2, STRIDE + 4] = END
    loss = lambda: -np.where(padding(lines), 0, model.log_probs(lines)).sum(dtype=float) / (6 * STRIDE)
    for name, slopes in model.gradients(lines).items():
        at, weights = np.unravel_index(np.argmax(abs(slopes)), slopes.shape), getattr(model, name)
        here, found = weights[at], []
        for step in (0.005, -0.005):
            weights[at] = here + step
            found.append(loss())
        weights[at] = here
        assert (found[0] - found[1]) / 0.01 == pytest.approx(slopes[at], rel=0.02)


def test_idle_workers_forget_their_words(monkeypatch):
    monkeypatch.setattr(subwords, "KEPT_SECONDS", 0.3)
    with subwords.kept_subwords(subwords.vocabulary_json()) as words:
        first = words.encode(b"some words")
        seen = weakref.ref(words)
    with subwords.kept_subwords(subwords.vocabulary_json()) as again:
        assert again is words  # the next task comes soon
        time.sleep(0.6)
        assert subwords.worker_subwords(subwords.vocabulary_json()) is again
    del words, again
    for _ in range(100):
        if seen() is None:
            break
        time.sleep(0.1)
    assert seen() is None
    with subwords.kept_subwords(subwords.vocabulary_json()) as words:
        assert words.encode(b"some words") == first

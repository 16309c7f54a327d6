"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

# Names that the operators use for columns of their own, and a few awkward ones.
EXTRA = ["_id", "_key", "_keep", "_size", "_same", "_text", "_source", "_bucket", "_slot", "_copy", "_maybe", "_density", "_stays", "keep_id",
         "group_size", "kept", "size", "source_size", "target", "copies", "taken", "toxicity", "text_key", "root", "bands", "c0", "c1", "a.b"]


def test_stages_keep_user_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    invented = ["".join(rng.choice(["ba", "ke", "lo", "mi", "tu", "ras"]) for _ in range(4)) for _ in range(400)]
    texts = [" ".join(rng.choice(invented) for _ in range(80)) for _ in range(12)]
    texts += [texts[0], texts[1] + " more", None, ""]
    columns = ", ".join(["doc_id long", "text string", "lang string", "source string", "n_chars long", *(f"`{c}` string" for c in EXTRA)])
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *(f"{c} {i}" for c in EXTRA)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(len(rows))], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0].strip("`") for c in columns.split(", ")]
        found = [tuple(r) for r in docs.collect()]
        assert set(found) <= set(rows)
        left.append(sorted({r[0] for r in found}))
    assert left[0] == list(range(16))
    assert left[1] == [*range(1, 14), 15]  # of equal texts the largest id stays
    assert left[2] == [*range(1, 13), 15]

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left[3])
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for before, after in zip(places, places[1:]):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0)

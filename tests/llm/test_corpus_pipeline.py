"""The stages of the corpus pipeline, one after the other, over made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from assaylake.llm.storage import stored


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    # Made up for the test: an insult that labels mark, copies, a quoted benchmark passage, empty texts and no id.
    rng = np.random.default_rng(4)
    plain = [" ".join(f"w{k}x" for k in rng.integers(200, size=40)) for _ in range(200)]
    rude = [f"{t} grumblefoot" for t in plain[160:]]
    passage = " ".join(f"w{k}x" for k in rng.integers(200, size=20))
    special = [plain[0].replace(" ", "  "), f"{plain[1][:100]}\n{passage}", None, ""]
    texts = plain[:160] + rude + special
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)] + [(None, "a text of its own without an id", "en", "web", 31)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame(rows, schema)
    labels = [(i, int(i >= 160), 1) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "_"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == {None, *range(160), *range(200, 204)}
    assert all(later <= earlier and None in later for earlier, later in zip(left, left[1:]))
    assert 200 not in left[1] and left[2] - left[3] == {201}
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left[3]

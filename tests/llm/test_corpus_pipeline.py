"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_only_what_a_cut_broke_is_dropped(spark):
    # Made-up texts. The passage is repeated along with the last byte of the character before it
    # and the first byte of the one after it; the bytes left on both sides would form a new character.
    passage = " ".join(f"word{i}" for i in range(60))
    texts = {
        1: f"left \ufffd é{passage}ü right",
        2: f"other ĩ{passage}ý end",
        3: "a lost \ufffd character",
        4: "\ufffd",
        5: passage,
    }
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    want = {1: "left \ufffd  right", 2: "other  end", 3: texts[3], 4: texts[4]}
    assert got == {i: (t, len(t)) for i, t in want.items()}

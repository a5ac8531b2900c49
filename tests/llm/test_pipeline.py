"""The corpus pipeline stage by stage, on made-up documents with clashing columns, nulls and no rows at all."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, copies string, lang_pred string, size string, component_id string"


def text(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture
def root(spark, scratch_dir):
    spark.createDataFrame([(1, text(50, 20)), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    return scratch_dir


def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", "c", "p", "z", "g") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def test_stages_keep_what_they_should(spark, root):
    near = text(3, 300)
    docs = documents(spark, [text(1), text(2), None, "", "123 456", text(1), near, near + " one more", text(4) + " " + text(50, 20), text(5)])
    stages = dict(corpus_pipeline.STAGES)
    want = {
        "language": {0, 1, 5, 6, 7, 8, 9},
        "exact duplicates": {1, 3, 4, 5, 6, 7, 8, 9},
        "near duplicates": {0, 1, 2, 3, 4, 6, 8, 9},
        "benchmark passages": set(range(10)) - {8},
    }
    for name, kept in want.items():
        got = stages[name](spark, docs, root)
        assert got.columns == docs.columns and {r.doc_id for r in got.collect()} == kept, name
    mix = stages["source mix"](spark, docs, root).collect()
    assert mix[0].__fields__ == [*[c for c in docs.columns if c != "copies"], "copies"] and all(isinstance(r.copies, int) and r.copies > 0 for r in mix)


def test_stages_take_empty_tables(spark, root):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), root).collect() == [], name


def test_run(spark, root):
    documents(spark, [text(i) for i in range(20)] * 2).write.parquet(os.path.join(root, "documents.parquet"))
    got = corpus_pipeline.run(spark, root).collect()
    assert len({r.text for r in got}) == len(got) > 5

"""The stages from raw documents to packed sequences, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_operators import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], SCHEMA)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(3)
    copied, other, alone, unnamed = (prose(rng, 80) for _ in range(4))
    rows = [(4, copied), (7, copied), (7, other), (9, alone), (9, alone), (None, unnamed), (None, unnamed), (None, copied), (11, None), (12, "")]
    kept = corpus_pipeline.without_near_copies(spark, table(spark, rows), "")
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect()), key=str) == \
        sorted([(4, copied), (7, other), (9, alone), (0, unnamed), (11, None)], key=str)


def test_toxic_copied_repeated_and_leaked_texts_go(spark, tmp_path):
    rng = random.Random(4)
    # Made-up insults.
    insults = ["zorg", "plarg", "grunx", "vrotz"]
    rude = lambda: f"{prose(rng, 30)} {' '.join(rng.sample(insults, 3))} {prose(rng, 30)}"
    rows = [(i, rude() if i % 6 == 0 else prose(rng, 70)) for i in range(600)]
    passage, item = prose(rng, 60), prose(rng, 40)
    rows += [(1000, rows[1][1]), (1001, f"{prose(rng, 50)} {passage}"), (1002, f"{passage} {prose(rng, 50)}"), (1003, f"{prose(rng, 50)} {item}")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert not {1000, 1003} & tokens.keys() and {1001, 1002} <= tokens.keys()
    assert tokens[1002] < 0.7 * tokens[1001]
    toxic = {i for i in range(0, 600, 6)}
    assert len(toxic & tokens.keys()) <= 5 and len(tokens.keys() - toxic) >= 490
    assert sum(r["length"] for r in pieces) == sum(tokens.values())

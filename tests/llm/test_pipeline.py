"""All stages of the corpus pipeline over made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import ODD, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, bytes string"


def run(spark, folder, docs, items):
    spark.createDataFrame(docs, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_stages_keep_clean_rows_and_act_on_the_others(spark, tmp_path):
    passage = prose(900, 14)
    # An access key made up for the test.
    secret = "AKIA" + "Q7RW2K9LX4ZT5B8M"
    texts = {i: prose(i, 60 + i) for i in range(30)}
    rows = [*texts.items(), (5, texts[5]), (40, texts[7]), (41, texts[8] + " extra"), (None, prose(77, 80)),
            (50, prose(50, 40) + " " + passage), (None, prose(51, 40) + " " + passage), (None, "too short"),
            (60, prose(60, 70) + f" {secret} end"), *((100 + i, t) for i, t in enumerate(ODD))]
    docs = [(i, t, "en", "s", len(t or ""), "kept apart") for i, t in rows]
    found = run(spark, str(tmp_path), docs, [(1, passage)]).collect()
    assert sorted((r["doc_id"] for r in found), key=str) == sorted([*range(30), 60, None], key=str)
    text = {r["doc_id"]: r["text"] for r in found}
    assert {i: text[i] for i in texts} == texts and text[None] == prose(77, 80)
    assert secret not in text[60] and text[60].endswith(" end")
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in found)


def test_no_documents(spark, tmp_path):
    assert run(spark, str(tmp_path), [], [(1, "a b c")]).count() == 0

"""Learned operators: accuracy on texts kept out of training, and exact base figures."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa

from strata.llm import languages, toxicity
from strata.llm.bytepairs import load_coder
from tests.llm.samples import ODD, prose

NORTH, SOUTH = "sch ung kei ver lich ein", "cion ado que ez lla mi"


def test_languages_of_unseen_texts(spark):
    rows = [(i, prose(i, 25, (NORTH, SOUTH)[i % 2]), ("north", "south")[i % 2]) for i in range(80)]
    docs = spark.createDataFrame(rows + [(900, None, "north"), (901, "text", None)], "id long, text string, lang string")
    trees = languages.learn(docs.where("id < 60 OR id >= 900"))
    got = {r.id: r for r in languages.identify(docs, trees).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and all(0 <= r.score <= 1 for r in got.values())
    odd = spark.createDataFrame(list(enumerate(ODD)), "id long, text string")
    found = [r.lang_pred for r in languages.identify(odd, trees).orderBy("id").collect()]
    assert [x == "und" for x in found] == [not any(c.isalpha() for c in t or "") for t in ODD]
    assert {r.lang_pred for r in languages.identify(odd, languages.learn(docs.limit(0))).collect()} == {"und"}


def test_toxicity_finds_altered_insults(spark):
    """The insults are made-up words."""
    def text(i, word=""):
        words = prose(i, 30).split()
        return " ".join([*words[:10], word, *words[10:]])
    bad = ["grubnak", "zwivoll"]
    rows = [(text(i, bad[i // 3 % 2]) if i % 3 == 0 else text(i), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    cases = [text(900, "grubnak"), text(901, "gru-bnak"), text(902, "zwivollen"), text(903, "grubxnak"), text(906, "g r u b n a k"),
             text(907, "z. w. i. v. o. l. l."), text(904), text(905), *ODD]
    docs = spark.createDataFrame(list(enumerate(cases)), "id long, text string")
    got = [r.predicted for r in toxicity.toxicity(docs, model).orderBy("id").collect()]
    assert got == [1] * 6 + [0] * (2 + len(ODD))
    assert toxicity.learn(spark.createDataFrame([("a", 0)], "text string, toxic int")) is None
    assert {r.score for r in toxicity.toxicity(docs, None).collect()} == {0.0}

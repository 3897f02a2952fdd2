"""Quality rules, near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
from strata.llm import decontaminate, near_duplicates, quality
from tests.llm.samples import ODD, lowered, prose, spaced_words

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _docs(spark, texts):
    """Rows with an extra column named like one of the measures."""
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "web", "extra") for i, t in enumerate(texts)], SCHEMA)


def _measures(text):
    words, covered = spaced_words(text), set()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    for i in range(len(words) - 4):
        if windows[tuple(words[i:i + 5])] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if spaced_words(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(spark):
    texts = [*ODD, prose(1, 40), prose(2, 30) + "\n" + prose(2, 30), "a b c d e " * 40, "# | <a>\n# | <a>\n* b", "w w w w w w"]
    got = {r.doc_id: r for r in quality.text_measures(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(text), text


def test_group_limits_keep_usual_texts_and_reject_outliers(spark):
    usual = [prose(i, 60) for i in range(40)]
    odd_one = " ".join(w + "***" for w in prose(99, 60).split())
    docs = _docs(spark, [*usual, odd_one, "too short", None])
    kept = {r.doc_id for r in quality.passing_documents(docs).collect()}
    assert kept == set(range(40))
    assert quality.passing_documents(docs).columns == docs.columns
    assert quality.passing_documents(docs.limit(0)).count() == 0


def _shingles(text, length):
    words = spaced_words(lowered(text))
    return frozenset(tuple(words[i:i + length]) for i in range(max(len(words) - length + 1, min(len(words), 1))))


def _groups(texts, length):
    sets = [_shingles(t, length) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


def _edited(text, seed, share):
    draw = random.Random(seed)
    return " ".join("new" + str(draw.randrange(99)) if draw.random() < share else w for w in text.split())


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    base, other = prose(5, 200), prose(6, 150)
    texts = [*ODD, base, base, base.upper(), *[_edited(base, i, i / 700) for i in range(60)],
             *[_edited(other, i, 0.04) for i in range(30)], *[prose(100 + i, 80) for i in range(20)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)
    for block, length in ((near_duplicates.BLOCK, 2), (7, 2), (near_duplicates.BLOCK, 5), (7, 5)):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        group, sizes = _groups(texts, length)
        got = {r.id: r for r in near_duplicates.near_duplicates(docs, length).collect()}
        assert [got[i].component_id for i in range(len(texts))] == group
        assert [got[i].n_shingles for i in range(len(texts))] == sizes
        assert all(r.kept == (r.id == r.component_id) for r in got.values())


def test_distinct_documents_compare_five_words(spark):
    """Some texts are alike by pairs of words but not by five."""
    base = prose(5, 200)
    texts = [*ODD, "a b c", "a b c", "a b d", *[_edited(base, i, i / 700) for i in range(40)]]
    group, by_pairs = _groups(texts, 5)[0], _groups(texts, 2)[0]
    assert group != by_pairs
    docs = _docs(spark, texts)
    assert {r.doc_id for r in corpus_pipeline.distinct(spark, docs, "").collect()} == set(group)


def test_near_duplicates_of_nothing_and_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, None)], "id long, text string")
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.id is None, r.component_id, r.kept) for r in rows if r.id) == [(False, 4, True)]
    assert [(r.component_id, r.kept) for r in rows if r.id is None] == [(None, True)] * 2


def _passages(texts, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = {}
    for key, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(key))
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        out.append((len(w), len(hit), sorted(found)))
    return out


def test_passages_match_brute_force(spark):
    items = [(i, prose(50 + i, 30)) for i in range(12)] + [(20, "Tiny item"), (21, "é"), (22, None), (23, "!!"), (3, prose(53, 30)),
                                                           (24, "six words stand in this item")]
    texts = [*ODD, prose(1, 60), prose(2, 20) + " " + prose(50, 30), " ".join(prose(51, 30).split()[5:15]),
             " ".join(prose(51, 30).split()[5:14]), prose(52, 30).replace(" ", ", ") + prose(52, 30), "a tiny, ITEM é",
             "six words stand in this item six words stand in this item", prose(55, 30)[10:] + " " + prose(56, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in
           decontaminate.find_passages(docs, spark.createDataFrame(items, "id long, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == _passages(texts, items)


def test_passages_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, prose(1, 30))], "id long, text string")
    assert [tuple(r) for r in decontaminate.find_passages(docs, docs.limit(0)).collect()] == [(1, 30, 0, [])]
    assert decontaminate.find_passages(docs.limit(0), docs).count() == 0

"""Ranked search against a plain computation on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re

from docshift.llm import search

TERM = re.compile(search.TERM)


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs: list[tuple], items: dict, most: int) -> list[tuple]:
    found = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_all = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    out = []
    for item, wanted in items.items():
        scores = []
        for doc_id, own in found:
            score, length = 0, 10 + 90 * len(own) * n_docs // max(1, n_all)
            for t in wanted & set(own):
                df, tf = sum(t in other for _, other in found), own.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * length))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        out += [(item, i + 1, None if d == math.inf else d, -s) for i, (s, d) in enumerate(sorted(scores)[:most])]
    return out


def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(7)
    words = ["".join(rng.choices("aBcé漢9", k=rng.randint(1, 4))) for _ in range(60)]
    prose = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "-", "_", "  ", "\x7f"]) for w in rng.choices(words, k=n))
    docs = [(i, prose(rng.choice([0, 1, 3, 20, 90]))) for i in range(80)]
    docs += [(100 + i, docs[5][1]) for i in range(15)] + [(200, None), (201, ""), (202, "--- !"), (None, docs[7][1]), (3, docs[9][1])]
    docs += [(300, "no break and İ \U0001f642x " * 9000)]
    items = [(i, prose(rng.choice([1, 4, 30]))) for i in range(12)] + [(20, None), (21, ""), (22, "unheard"), (None, words[1]), (0, words[2]), (23, "NO BREAK \U0001f642x")]
    return docs, items


def test_search_equals_a_plain_one(spark, monkeypatch):
    docs, items = corpus()
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    expected = sorted(plain(docs, wanted, 4), key=str)
    extra = lambda rows, name: spark.createDataFrame([(*r, "clash", 1) for r in rows], f"{name} long, text string, terms string, score int")
    corpus_rows, searched = extra(docs, "doc_id").repartition(4), extra(items, "item_id")
    assert sorted((tuple(r) for r in search.search(corpus_rows, searched, 4).collect()), key=str) == expected
    # In several scans, and a few documents at a time, the result is the same.
    monkeypatch.setattr(search, "SCANNED_TERMS", 25)
    assert sorted((tuple(r) for r in search.search(corpus_rows, searched, 4).collect()), key=str) == expected


def test_search_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.where("false"), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0

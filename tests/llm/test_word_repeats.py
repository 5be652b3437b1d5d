"""Repeated word passages against a plain computation on small rows made up for the test."""

from __future__ import annotations

import random
import re

from docshift.llm import word_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs: list[tuple]) -> dict[int, list[str]]:
    """The words left of each document."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        out[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return out


def corpus() -> list[tuple]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcé漢 ", k=rng.randint(1, 5))) for _ in range(400)]
    prose = lambda n: rng.choices(words, k=n)
    passage, base = prose(27), prose(150)
    texts = [None, "", " \n", "two words", "same " * 60, " ".join(prose(20) * 3), "ab " * 19, " ".join([*prose(30), *passage, *passage])]
    texts += [" ".join([*prose(rng.randint(0, 40)), *passage, *prose(rng.randint(0, 40))]) for _ in range(12)]
    for changed in (0, 0, 0, 1, 1, 2, 3, 5, 9, 15):
        copy = list(base)
        for _ in range(changed):
            copy[rng.randrange(len(copy))] = rng.choice(words).upper()
        texts.append("\t\n".join(copy))
    texts += [" ".join(prose(rng.randint(15, 300))) for _ in range(10)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def left(spark, rows: list[tuple]) -> dict:
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, anchor string, start int").repartition(3)
    found = word_repeats.remove_repeated_words(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed", "kept"]
    got = found.collect()
    assert len(got) == len(rows)
    assert all(r.n_words == len(WORD.findall(r.text or "")) == r.n_removed + len(WORD.findall(r.kept)) for r in got)
    return {r.doc_id: r.kept for r in got}


def test_removal_equals_all_windows(spark, monkeypatch):
    rows = corpus()
    want = {k: " ".join(v) for k, v in plain(rows).items()}
    assert sum(map(len, want.values())) < 0.7 * sum(len(" ".join(WORD.findall(t or ""))) for _, t in rows)
    assert left(spark, rows) == want
    # Several shards and automata, and no common anchor, change nothing.
    monkeypatch.setattr(word_repeats, "SHARD_WORDS", 500)
    monkeypatch.setattr(word_repeats, "AUTOMATON_WORDS", 90)
    monkeypatch.setattr(word_repeats, "COMMON_LEAST", 2)
    assert left(spark, rows) == want


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    long = " ".join(f"v{i}" for i in range(200_000))
    rows = [(1, text), (1, text), (None, text + " end"), (None, "x"), (5, long), (6, "start " + long)]
    got = left(spark, rows)
    assert got[1] == text and got[5] == long and got[6] == "start"
    assert word_repeats.remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_automaton_tells_how_much_stood_earlier():
    rng = random.Random(2)
    automaton, before = word_repeats.SuffixAutomaton(), []
    for _ in range(60):
        passage = rng.choices(range(3), k=rng.randint(1, 12))
        seen = automaton.feed(passage)
        for i in range(len(passage)):
            earlier = [*before, passage[:i]]
            ends = {tuple(p[a:b]) for p in earlier for b in range(len(p) + 1) for a in range(b)}
            assert seen[i] == max((n for n in range(1, i + 2) if tuple(passage[i + 1 - n : i + 1]) in ends), default=0)
        before.append(passage)

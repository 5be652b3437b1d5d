"""Every corpus operator against a plain computation on small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from docshift.llm import (
    byte_bpe, elias_fano, licenses, mixing, near_duplicates, quality, repeats, token_files, toxicity, urls, vectors,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, anchors string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int = 3) -> list[tuple]:
    """Random prose with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(40), rng.choices(words, k=120)
    texts = [None, "", " \n\t ", "one two", "Two words\x0b", "a" * 3000, "same " * 60, passage]
    texts += [prose(rng.randint(1, 200)) for _ in range(30)]
    texts += [prose(20) + "\n" + passage + "\n" + prose(20) for _ in range(5)]
    for changed in (0, 0, 1, 2, 3, 4, 5, 6, 8):
        copy = list(base)
        for _ in range(changed):
            copy[rng.randrange(len(copy))] = rng.choice(words).upper()
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(i, t, rng.choice(["x", "y", None]), rng.choice(["s1", "s2", None]), len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return [*rows, (None, "no id at all", None, None, 12, None, None)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_byte_bpe_equals_tiktoken_and_decodes_exactly(docs, nothing):
    path = byte_bpe.rank_file()
    bpe = byte_bpe.tokenizer(path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    coded = docs.withColumn("ids", byte_bpe.encode_text(F.col("text"), path))
    for r in coded.withColumn("back", byte_bpe.decode_ids(F.col("ids"), path)).collect():
        assert r.ids == known.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
    assert nothing.select(byte_bpe.encode_text(F.col("text"), path)).count() == 0


def test_elias_fano_finds_every_number():
    for count in (0, 1, 64, 65, 500):
        values = np.cumsum(np.random.default_rng(count).integers(0, 900, count))
        code = elias_fano.EliasFano.encode(values)
        assert [code.select(i) for i in range(count)] == values.tolist()
        assert count == 0 or code.values().tolist() == values.tolist()


def test_token_files_round_trip(spark, docs, rows, nothing, tmp_path):
    path = token_files.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(docs, f"{tmp_path}/t", path, 2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/t").collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    chosen = spark.createDataFrame([(3,), (20,), (3,), (None,), (10**9,)], "doc_id long")
    some = token_files.read_chosen_documents(f"{tmp_path}/t", chosen).collect()
    assert sorted(some, key=lambda r: r.doc_id) == [got[3], got[20]]
    token_files.write_token_files(nothing, f"{tmp_path}/none", path, 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_quality_counts_and_limits(docs, nothing):
    for r in quality.judge_quality(docs).collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert tuple(r.counts)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
        )
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(nothing).count() == 0


def test_filtering_by_quality_measures_each_text_once(docs):
    plan = quality.judge_quality(docs).where("kept")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_near_duplicates_equal_all_pairs(docs, rows, nothing):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(lambda: 1 << 60)
    for g, (doc_id, *_) in zip(group, rows, strict=True):
        least[g] = min(least[g], 1 << 60 if doc_id is None else doc_id)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {d: v for d, v in got.items() if d is not None} == {
        r[0]: (len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True) if r[0] is not None
    }
    assert len(set(group)) < len(rows)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_repeats_equal_all_windows(docs, rows, nothing):
    first: dict[bytes, float] = {}
    key = lambda doc_id: float("inf") if doc_id is None else doc_id
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], float("inf")), key(doc_id))
    found = repeats.find_repeats(docs)
    removed = 0
    for r in found.withColumn("rest", repeats.without(F.col("text"), F.col("repeats"))).collect():
        data = (r.text or "").encode()
        gone = {j for i in range(len(data) - 49) if first[data[i : i + 50]] < key(r.doc_id) for j in range(i, i + 50)}
        assert bytes(r.rest) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert sum(s.end - s.start for s in r.repeats) == len(gone)
        removed += len(gone)
    assert removed
    assert repeats.find_repeats(nothing).count() == 0


def test_mix_meets_its_targets(docs, rows, nothing):
    got = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == sorted((r[0] is None, r[0] or 0) for r in rows)
    total, taken, targets = sum(r.size for r in got), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(nothing).count() == 0


def test_url_rules_and_model(spark):
    rules = {"org/": "allow", "bad.org/x": "block", "com/": "block"}
    rows = [(i, f"http://good{i}.org/tea/{i}") for i in range(80)] + [(100 + i, f"http://s{i}.com/casino/{i}") for i in range(80)]
    odd = [(300, None), (301, "no scheme"), (302, "HTTP://A.Bad.ORG/x?y#z"), (303, "http://new.net/tea/9"), (304, "http://new.net/casino/9")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows + odd, "page_id long, url string"), rules).collect()}
    assert (got[300].host, got[300].path, got[301].host, got[301].rule) == ("", "", "", None)
    assert (got[302].host, got[302].path, got[302].rule, got[302].verdict) == ("a.bad.org", "/x", "bad.org/x", "block")
    assert (got[303].verdict, got[304].verdict) == ("allow", "block")
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_url_model_reads_the_whole_url(spark):
    rows = [f"http://s{i}.{end}" for i in range(80) for end in ("org/p?q=tea", "com/p?q=casino")]
    rows += ["http://new.net/p?q=tea", "http://new.net/p?q=casino", "new.net/tea", "new.net/casino"]
    judged = urls.judge_urls(spark.createDataFrame([(url,) for url in rows], "url string"), {"org/": "allow", "com/": "block"})
    scores = {r.url: r.score for r in judged.where("rule is null").collect()}
    assert scores["http://new.net/p?q=tea"] > scores["http://new.net/p?q=casino"]
    assert scores["new.net/tea"] > scores["new.net/casino"]


def test_url_model_keeps_rare_strings_of_many_urls(spark):
    # Made-up URLs: "qzx" stands in 8 of 6008, far less than one character in 32768.
    rows = [f"http://s{i}.{end}/{'common/' * 12}" for i in range(3000) for end in ("org", "com")]
    rows += [f"http://s{i}.org/qzx" for i in range(8)] + ["http://new.net/qzx", "http://new.net/kwv"]
    pages = spark.createDataFrame([(url,) for url in rows], "url string")
    judged = urls.judge_urls(pages, {"org/": "allow", "com/": "block"})
    scores = {r.url: r.score for r in judged.where("rule is null").collect()}
    assert scores["http://new.net/qzx"] > scores["http://new.net/kwv"] + 0.02


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((600, 16)).astype(np.float32)
    points[7] = points[8]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in vectors.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 600, 20):
        away = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        away[query] = np.inf
        hits += len(set(np.argsort(away, kind="stable")[:5]) & set(got[query]))
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 5 * 30
    few = df.where("vec_id < 4")
    assert vectors.nearest_neighbours(few, few.where("vec_id = 0"), 5).count() == 3
    assert vectors.nearest_neighbours(df.where("false"), df, 5).count() == 0


@pytest.fixture(scope="module")
def license_model(docs):
    return licenses.fit(docs)


def test_licenses_are_named(docs, nothing, license_model):
    model = license_model
    notice = docs.withColumn("text", F.concat(F.coalesce("text", F.lit("")), F.lit("\nReleased under the MIT License.")))
    find = lambda df: df.select("text", licenses.find_licenses(F.col("text"), model).alias("found")).collect()
    assert all(not r.found for r in find(docs))
    for r in find(notice):
        assert [(n.line, n.family) for n in r.found] == [(r.text.count("\n") + 1, "MIT")]
    assert find(nothing) == []


def test_wrapped_licenses_are_named(spark, license_model):
    gpl = (
        "This program is free software: you can redistribute it and/or modify\n"
        "it under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n"
        "(at your option) any later version."
    )
    texts = {
        "one\ntwo three\n" + gpl: [(3, "GPL")],
        "/*\n * " + gpl.replace("\n", "\n * ") + "\n */\nint x;": [(2, "GPL")],
        gpl.replace(" ", "\n"): [(1, "GPL")],
        gpl + "\n\n" + gpl + "\nReleased under the\nMIT License.": [(1, "GPL"), (6, "GPL"), (10, "MIT")],
        "This program is free software\nand the terms of the sale are public": [],
    }
    find = licenses.find_licenses(F.col("text"), license_model)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", find.alias("found"))
    assert {r.text: [(n.line, n.family) for n in r.found] for r in rows.collect()} == texts


def test_license_families_are_told_apart(spark, license_model):
    header = (
        "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\n"
        "License as published by the Free Software Foundation"
    )
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        header.format("library", "Lesser"): ["LGPL"],
        header.format("program", "Affero"): ["AGPL"],
        commons.format(""): ["CC-BY"],
        commons.format("-ShareAlike"): ["CC-BY-SA"],
        commons.format("-NonCommercial-NoDerivatives"): ["CC-BY-NC-ND"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA"],
        "Licensed under CC BY-NC 3.0": ["CC-BY-NC"],
        "Licensed under CC BY 4.0.": ["CC-BY"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": ["ISC"],
        "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0": ["EPL"],
        "You may not use this file except in compliance with the Apache License, Version 2.0.": ["Apache-2.0"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: LGPL-2.1-or-later\nint x;": ["LGPL"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
        "SPDX-License-Identifier: Zlib": [],
        "Not licensed under the MIT license": [],
        "This work is not licensed under the GNU General Public License, version 3.": [],
        "This is not a toy. Released under the MIT License.": ["MIT"],
        "Licensed under the MIT license.\nLicensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
    }
    find = licenses.find_licenses(F.col("text"), license_model)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", find.alias("found"))
    assert {r.text: [n.family for n in r.found] for r in rows.collect()} == texts


def test_toxicity_learns_words_and_reads_clauses(spark):
    # Made-up insults: "blorf" marks a text as toxic, nothing else does.
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choices(["tea", "rain", "tree", "road", "lamp", "song"], k=30))
    rows = [(i, plain() + (" you blorf. " if i % 4 == 0 else ". ") + plain(), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    scored = df.select("toxic", toxicity.held_out(F.col("doc_id")).alias("held"), toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in scored)
    reader = toxicity.Reader(model)
    assert reader.clauses("you are not a blorf.").argmax() == 2 and reader.clauses("they said blorf.").argmax() == 3
    assert toxicity.fit(df.where("false"), df).words == {}


def test_pipeline_keeps_columns_and_encodes(spark, docs):
    kept = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, "")
        assert after.columns == kept.columns
        kept = spark.createDataFrame(after.collect(), after.schema)
    texts = [r.text for r in kept.collect()]
    assert texts and set(Counter(texts).values()) <= {1, 2}
    assert corpus_pipeline.encode(spark, kept, "").where("n_tokens > 0").count() == len(texts)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    groups = lambda rows: {
        (r.doc_id, r.variant): r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    }
    found = groups([(1, a), (1, b), (2, a + " end"), (3, b + " end")])
    assert len(found) == 4 and set(found.values()) == {1}
    assert set(groups([(5, a), (None, a + " end")]).values()) == {5}
    docs = spark.createDataFrame([(5, a), (None, a + " end"), (None, b)], "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [a, b]

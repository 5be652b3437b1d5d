"""License notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression on hashed words and word pairs names the license family
of a passage, or none.  It is trained on variations of known notices against ordinary
paragraphs of the corpus.  A prediction counts only when a notice of that family agrees:
most of the notice's word pairs must occur in the passage, and so must half of those that
tell the family from the others ("GNU General" from "GNU Lesser General").

A passage is wherever the word pairs of a notice gather in a text, line breaks aside, since
a notice may be wrapped over several lines or stand amid other text.  A negated notice
("not licensed under ...") names no license.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.blocks import TextBlock, mix, text_blocks
from docshift.llm.sampling import lowest_hashes

#: Usual notices of each license family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL": [
        "Licensed under the Eclipse Public License 2.0.",
        "The accompanying materials are made available under the terms of the Eclipse Public License",
    ],
}
#: The GNU licenses and the Creative Commons licenses differ only by name.
for _family, _name in {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}.items():
    NOTICES[_family] = [
        f"This work is licensed under the GNU {_name} Public License, version 3.",
        f"Licensed under the GNU {_name} Public License, version 2.",
        f"This program is free software: you can redistribute it under the terms of the GNU {_name} Public License",
    ]
for _family, _name in {
    "CC-BY": "Attribution",
    "CC-BY-SA": "Attribution-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES[_family] = [f"This work is licensed under a Creative Commons {_name} License."]
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[_family] += [
            f"Licensed under {_family.replace('-', ' ', 1)} {_version}.",
            f"This work is licensed under a Creative Commons {_name} {_version} International License.",
            f"SPDX-License-Identifier: {_family}-{_version}",
        ]
#: Identifiers that stand for a family in machine-readable notices.
for _family, _names in {
    "Apache-2.0": ["Apache-2.0"],
    "MIT": ["MIT"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["ISC"],
    "MPL-2.0": ["MPL-2.0"],
    "EPL": ["EPL-1.0", "EPL-2.0"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["AGPL-3.0"],
}.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {name}" for name in _names]
FAMILIES = list(NOTICES)
#: Slots for hashed words and word pairs.
SLOTS = 1 << 14
#: Ordinary texts read for training, and paragraphs taken of them.
TRAINING_TEXTS, TRAINING_PARAGRAPHS = 1_000, 2_000
#: Variations made of the notices of each family.
VARIATIONS = 300
#: Share of a notice's word pairs that confirms a prediction.
AGREEMENT = 0.7
#: Words that may stand between two pairs of a notice at the edge of its run.
GAP = 8
#: Words that negate a notice, and how many words before it they may stand.
NEGATIONS, NEGATION_REACH = "not never neither nor isn aren wasn cannot", 2


def _pair_up(words: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Hash of each word and the one before it in its group; the first word stands alone."""
    pairs = words.copy()
    same = np.flatnonzero(group[1:] == group[:-1]) + 1
    pairs[same] = mix(words[same] + words[same - 1] * np.uint64(3))
    return pairs


def _pairs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word and of the pair it ends, and the paragraph (line) it lies in.

    Marks at the edges of words are ignored, so that a final full stop changes nothing.
    """
    plain = block.data >= 128
    plain |= np.isin(block.data, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
    starts, ends = block.spans(plain)
    words = block.hashes(starts, ends, lower=True)
    new_line = np.zeros(len(block.data) + 1, dtype=np.int64)
    new_line[1:] = np.cumsum(block.data == 10)
    line = new_line[starts] + block.text_of(starts)
    return words, _pair_up(words, line), line


@dataclass
class LicenseModel:
    weights: np.ndarray
    bias: np.ndarray
    certain: float

    def probabilities(self, words: np.ndarray, pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of each family, and last of none, for the paragraphs that begin at ``starts``."""
        score = self.weights[words % SLOTS] + self.weights[pairs % SLOTS]
        sizes = np.diff(np.append(starts, len(words)))[:, None]
        score = np.add.reduceat(score, starts, axis=0) / np.sqrt(2 * sizes) + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


@dataclass
class Notice:
    """The word pairs of a notice, and those of them that no other family's notices have."""

    family: int
    pairs: np.ndarray
    telling: np.ndarray


def _notices() -> list[Notice]:
    found = []
    for family, notices in enumerate(NOTICES.values()):
        for block in text_blocks(pa.array(notices)):
            _, pairs, line = _pairs(block)
            found += [(family, np.unique(pairs[line == i])) for i in np.unique(line)]
    of_family = [np.concatenate([pairs for f, pairs in found if f == family]) for family in range(len(FAMILIES))]
    others = [np.concatenate(of_family[:f] + of_family[f + 1 :]) for f in range(len(FAMILIES))]
    return [Notice(f, pairs, np.setdiff1d(pairs, others[f])) for f, pairs in found]


def _gathered(items: np.ndarray, spots: np.ndarray, need: int) -> Iterator[tuple[int, int]]:
    """First and last index of the shortest runs of ``items`` with ``need`` different ones,
    widened by the missing ones next to them; no two runs overlap."""
    seen: Counter[int] = Counter()
    runs, left = [], 0
    for right, item in enumerate(items):
        seen[item] += 1
        while len(seen) >= need:
            seen[items[left]] -= 1
            if not seen[items[left]]:
                del seen[items[left]]
                runs.append((spots[right] - spots[left], left, right))
            left += 1
    free = np.ones(len(items), dtype=bool)
    for _, left, right in sorted(runs):
        if free[left : right + 1].all():
            own = set(items[left : right + 1])
            while right + 1 < len(items) and free[right + 1] and items[right + 1] not in own and spots[right + 1] - spots[right] <= GAP:
                right += 1
                own.add(items[right])
            while left and free[left - 1] and items[left - 1] not in own and spots[left] - spots[left - 1] <= GAP:
                left -= 1
                own.add(items[left])
            free[left : right + 1] = False
            yield left, right


def _notice_runs(words: np.ndarray, joined: np.ndarray, text: np.ndarray, notices: list[Notice]) -> list[tuple[int, int, Notice]]:
    """Runs of words (first, end) in which a notice's pairs gather, telling ones among them."""
    known = np.unique(np.concatenate([notice.pairs for notice in notices]))
    hits = []
    for hashes, before in ((words, 0), (joined, 1)):
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        spots = np.flatnonzero((known[place] == hashes) & ((before == 0) | (words != hashes)))
        hits.append(np.stack([spots, spots - before, place[spots]]))
    spots, begins, items = (hits := np.concatenate(hits, axis=1))[:, np.argsort(hits[0], kind="stable")]
    runs = []
    for notice in notices:
        own = np.flatnonzero(np.isin(known, notice.pairs)[items])
        telling = np.isin(known, notice.telling)
        need = int(np.ceil(AGREEMENT * len(notice.pairs)))
        kinds = np.unique(text[spots[own]] * len(known) + items[own]) // len(known)
        for i in np.flatnonzero(np.bincount(kinds) >= need):
            mine = own[slice(*np.searchsorted(text[spots[own]], [i, i + 1]))]
            for a, b in _gathered(items[mine], spots[mine], need):
                if 2 * telling[np.unique(items[mine[a : b + 1]])].sum() >= max(1, len(notice.telling)):
                    runs.append((int(begins[mine[a]]), int(spots[mine[b]]) + 1, notice))
    return sorted(runs, key=lambda run: run[:2])


def _negated(words: np.ndarray, joined: np.ndarray, text: np.ndarray, first: int, end: int, notice: Notice, negations: np.ndarray) -> bool:
    """Whether a negation that is no part of the notice stands in the run or just before it."""
    start = max(first - NEGATION_REACH, int(np.searchsorted(text, text[first])))
    found = np.isin(words[start:end], negations) & ~np.isin(joined[start:end], notice.pairs)
    return bool(found.any())


def _vary(notice: str, filler: list[str], rng: np.random.Generator) -> str:
    """The notice with a few words lost and some ordinary words around it."""
    words = [w for w in notice.split() if rng.random() > 0.05]
    around = lambda: [filler[i] for i in rng.integers(0, len(filler), rng.integers(0, 8))] if filler and rng.random() < 0.5 else []
    return " ".join([*around(), *words, *around()])


def fit(docs: DataFrame, text: str = "text", seed: int = 11) -> LicenseModel:
    """Train on variations of ``NOTICES`` and on at most ``TRAINING_PARAGRAPHS``
    paragraphs of ``docs`` that resemble none of them.

    A fifth of the examples is kept apart to set how certain a prediction must be, so that
    at most one in a thousand ordinary paragraphs passes.
    """
    rng = np.random.default_rng(seed)
    texts = docs.select(F.col(text).alias("t")).where("t is not null")
    some = lowest_hashes(texts, F.col("t"), TRAINING_TEXTS)
    lines = some.select(F.explode(F.split("t", "\n")).alias("p")).where(F.trim("p") != "").distinct()
    ordinary = [r.p for r in lines.orderBy(F.xxhash64("p"), "p").limit(TRAINING_PARAGRAPHS).collect()]
    known = np.unique(np.concatenate([notice.pairs for notice in _notices()]))
    filler = [w for p in ordinary[:500] for w in p.split()]
    examples = [(_vary(notices[i % len(notices)], filler, rng), f) for f, notices in enumerate(NOTICES.values()) for i in range(VARIATIONS)]
    examples += [(p, len(FAMILIES)) for p in ordinary]
    rng.shuffle(examples)

    parts, size = [], 0
    for block in text_blocks(pa.array([str(example) for example, _ in examples])):
        words, pairs, line = _pairs(block)
        first = np.flatnonzero(np.diff(line, prepend=-1))
        alike = np.add.reduceat(np.isin(pairs, known), first) / np.diff(np.append(first, len(line)))
        label = np.array([int(label) for _, label in examples[block.first : block.last]])[line[first]]
        kept = (label < len(FAMILIES)) | (alike <= 0.2)
        inside = np.repeat(kept, np.diff(np.append(first, len(line))))
        lengths = np.diff(np.append(first, len(line)))[kept]
        parts.append((words[inside], pairs[inside], size + np.cumsum(lengths) - lengths, label[kept]))
        size += int(lengths.sum())
    words, pairs, starts, labels = (np.concatenate(p) for p in zip(*parts, strict=True))
    held = np.arange(len(labels)) % 5 == 0
    sizes = np.diff(np.append(starts, size))
    model = LicenseModel(np.zeros((SLOTS, len(FAMILIES) + 1)), np.zeros(len(FAMILIES) + 1), 0.5)
    goal = np.eye(len(FAMILIES) + 1)[labels]
    # Every word and pair by slot, so that the slopes of a slot are added up in one run.
    slots = np.concatenate([words, pairs]) % SLOTS
    order = np.argsort(slots, kind="stable")
    used, run = np.unique(slots[order], return_index=True)
    example = np.tile(np.repeat(np.arange(len(labels)), sizes), 2)[order]
    step, bias_step = np.zeros((len(used), len(goal[0]))), np.zeros_like(model.bias)
    for _ in range(60):
        error = (model.probabilities(words, pairs, starts) - goal) * ~held[:, None]
        bias_step += error.sum(axis=0) ** 2
        model.bias -= 0.5 * error.sum(axis=0) / np.sqrt(bias_step + 1e-8)
        slope = error / np.sqrt(2 * sizes)[:, None]
        change = np.add.reduceat(slope[example], run, axis=0)
        step += change**2
        model.weights[used] -= 0.5 * (change + 1e-3 * model.weights[used]) / np.sqrt(step + 1e-8)
    ordinary = model.probabilities(words, pairs, starts)[held & (labels == len(FAMILIES)), :-1]
    if len(ordinary):
        model.certain = float(np.clip(np.quantile(ordinary.max(axis=1), 0.999), 0.5, 0.95))
    return model


def find_licenses(text: Column, model: LicenseModel) -> Column:
    """The license notices of a text: line (from 1) where it begins, family and probability.

    Empty for a text without any, and for null.
    """

    @F.arrow_udf("array<struct<line:int,family:string,probability:double>>")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        notices = _notices()
        (negations,) = [_pairs(block)[0] for block in text_blocks(pa.array([NEGATIONS]))]
        for column in texts:
            found: list[list[dict]] = []
            for block in text_blocks(column):
                rows: list[list[dict]] = [[] for _ in range(len(block))]
                words, _, line = _pairs(block)
                if len(words):
                    breaks = np.concatenate([[0], np.cumsum(block.data == 10)])[block.offsets[:-1]]
                    text_of = np.searchsorted(breaks + np.arange(len(block)), line, side="right") - 1
                    joined = _pair_up(words, text_of)
                    settled = np.zeros((len(FAMILIES), len(words)), dtype=bool)
                    passages = []
                    for first, end, notice in _notice_runs(words, joined, text_of, notices):
                        own, family = np.concatenate([words[first : first + 1], joined[first + 1 : end]]), notice.family
                        sure = model.probabilities(words[first:end], own, np.array([0]))[0, :-1]
                        if (
                            not settled[family, first:end].any()
                            and sure.argmax() == family
                            and sure[family] >= model.certain
                            and not _negated(words, joined, text_of, first, end, notice, negations)
                        ):
                            settled[family, first:end] = True
                            passages.append((first, end, family, sure[family]))
                    for first, _, family, sure in sorted(passages):
                        owner = text_of[first]
                        number = int(line[first] - breaks[owner] - owner) + 1
                        rows[owner].append({"line": number, "family": FAMILIES[family], "probability": float(sure)})
                found += rows
            yield pa.array(found, pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64())])))

    return find(text)

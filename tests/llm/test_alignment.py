"""Token alignment against a plain computation on small rows made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docshift.llm import alignment

TEXTS = [
    None, "", " ", "  ", "a", "a ", " a", "a  b", "a \n b", "a\n\nb c", "tab\tand\x0bfeed ", "don't we'll 'S",
    "naïve café 漢字 かな 🙂🙂 x", "<|endoftext|> <s> </s> <unk> <0x41>", "a ▁ b", "▁", "nul\x00 byte", "no break 　 wide  x",
    "Tokenizers disagree about antidisestablishmentarianism, 12345678 times.", "same same same same", "same same same same",
    "é ᠎ x", "ﬁ ligature ½", "x" * 5000, ("long words and more " * 3000).strip(),
]


def plain(texts: list[str | None], byte_level: str, sentence_piece: str) -> list[tuple]:
    """Every token of both tokenizers by its bytes, and every pair that ends together."""
    first, second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=sentence_piece)
    first.encode_special_tokens = True
    shown = alignment._shown_bytes()
    rows, linked = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [
            [bytes(shown[c] for c in first.id_to_token(i)) for i in a],
            [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b],
        ]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            rows.append(([], [], {}))
            continue
        groups, ends, at = defaultdict(lambda: ([], [])), [], 0
        for s in spelled:
            total, own = 0, []
            for token in s:
                total += len(token)
                own.append(total)
            ends.append(own)
        common = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            at = 0
            for i, end in zip(ids, ends[side], strict=True):
                groups[common[at]][side].append(i)
                at += end == common[at]
        links = [(x[-1], y[-1]) for x, y in groups.values()]
        linked.update(links)
        rows.append((a, b, links, groups))
    most = defaultdict(int)
    for (_, b), n in linked.items():
        most[b] = max(most[b], n)
    out = []
    for a, b, links, *groups in rows:
        text = ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups[0].values()) if groups else ""
        out.append((
            len(a), len(b), len(links), len(links), sum(linked[x] == most[x[1]] for x in links), sum(linked[x] for x in links), text,
        ))
    return out


def test_alignment_equals_a_plain_one(spark):
    files = alignment.tokenizer_files()
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(3, "a row with a known id", None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, block string").repartition(3)
    got = Counter(tuple(r) for r in alignment.align_tokenizers(docs, *files).collect())
    want = plain([r[1] for r in rows], *files)
    assert got == Counter((r[0], *w) for r, w in zip(rows, want, strict=True))
    assert sum(w[0] == 0 for w in want) > 3 and sum(w[0] > 0 for w in want) > 15
    assert alignment.align_tokenizers(docs.where("false"), *files).count() == 0


def test_intervals_coalesce_where_a_start_reaches_the_furthest_end():
    order, group = alignment.coalesce(np.array([0, 4, 1, 6, 9]), np.array([4, 6, 3, 9, 12]))
    assert (order.tolist(), group.tolist()) == ([0, 2, 1, 3, 4], [0, 0, 1, 2, 3])

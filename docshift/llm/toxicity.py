"""Toxicity from a weighted grammar of clauses.

Words get roles: insult, threat, target, negation or reported speech.  Each role has a
small transducer that reads the roles of a clause in order; composed, they say what the
clause does: whether an insult or threat is aimed at someone, denied, or only quoted.
Texts are scored by what their clauses do, not by single words.

The roles of targets, negations and reports are word lists for four languages.  Insults
also come from labelled texts: words and word beginnings that toxic texts hold far more
often than others.  A logistic model then weighs the kinds of clauses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.session import materialize

#: Words of each role in English, German, French and Spanish.
ROLES = {
    "insult": "idiot idiots moron stupid pathetic worthless loser scum trottel dumm abschaum crétin imbécile stupide idiota imbécil estúpido",
    "threat": "kill hurt destroy töten umbringen vernichten tuer détruire matar destruir",
    "target": "you your he she they du dich ihr euch er sie tu toi vous il elle ils tú usted ustedes él ella ellos",
    "negation": "not no never nobody nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "report": "said says called wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
#: What a clause can do, in the order of the model's weights, and the weights before training.
KINDS = {"plain": 1.5, "aimed": 2.0, "denied": 0.3, "quoted": 0.3}
START = np.array([-3.0, *KINDS.values()])

#: Labelled texts of either class that are read for training.
TRAINING_TEXTS = 5_000
#: Letters of a learned beginning of words.
STEMS = range(4, 9)
#: Learned words are this much more frequent in toxic texts, on a log scale: as measured,
#: and still after two standard errors.
RATIO, SURE_RATIO = 3.9, 1.5

_TOKEN = re.compile(r"\w+|[.!?;:\n]")


@dataclass(frozen=True)
class Transducer:
    """``moves[state, role]`` is the next state (else it stays); a clause ends in a state."""

    moves: dict[tuple[int, str], int]
    states: int = 2


#: An insult or threat makes the clause an attack, unless a negation or report came first.
ATTACK = Transducer({(0, "insult"): 1, (0, "threat"): 1})
AIM = Transducer({(0, "target"): 1})
DENIAL = Transducer({(0, "negation"): 1, (0, "insult"): 2, (0, "threat"): 2}, 3)
REPORT = Transducer({(0, "report"): 1, (0, "insult"): 2, (0, "threat"): 2}, 3)


def compose(*machines: Transducer) -> tuple[dict[tuple[tuple[int, ...], str], tuple[int, ...]], dict[tuple[int, ...], str | None]]:
    """The machine that runs all of ``machines`` side by side, and the kind of clause of each end state."""
    states = list(product(*(range(m.states) for m in machines)))
    moves = {
        (state, role): tuple(m.moves.get((s, role), s) for m, s in zip(machines, state, strict=True))
        for state in states
        for role in ROLES
    }
    kinds = {}
    for attack, aim, denial, report in states:
        kind = "quoted" if report == 1 else "denied" if denial == 1 else "aimed" if aim else "plain"
        kinds[attack, aim, denial, report] = kind if attack else None
    return moves, kinds


GRAMMAR, ENDS = compose(ATTACK, AIM, DENIAL, REPORT)


@dataclass
class Model:
    """Learned insults with their weights, and the weights of the kinds of clauses."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=START.copy)

    def role(self, word: str) -> tuple[str, float] | None:
        for role, listed in _LISTED.items():
            if word in listed:
                return role, 1.0
        found = max((self.stems.get(word[:n], 0.0) for n in STEMS if len(word) >= n), default=0.0)
        found = max(found, self.words.get(word, 0.0))
        return ("insult", found) if found else None


_LISTED = {role: frozenset(words.split()) for role, words in ROLES.items()}


class Reader:
    """Reads texts by the grammar; remembers the roles of words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.roles: dict[str, tuple[str, float] | None] = {}

    def clauses(self, text: str) -> np.ndarray:
        """Summed strength of the attacks of each kind."""
        if len(self.roles) > 500_000:
            self.roles.clear()
        tokens = _TOKEN.findall(text.lower())
        for word in set(tokens).difference(self.roles):
            self.roles[word] = ("", 0.0) if len(word) == 1 and not word.isalnum() else self.model.role(word)
        sums, start = dict.fromkeys(KINDS, 0.0), (0, 0, 0, 0)
        state, strength = start, 0.0
        for role, weight in filter(None, [*map(self.roles.__getitem__, tokens), ("", 0.0)]):
            if role:
                state = GRAMMAR[state, role]
                strength += weight if role in ("insult", "threat") else 0.0
            else:
                if kind := ENDS[state]:
                    sums[kind] += strength
                state, strength = start, 0.0
        return np.log1p(np.array(list(sums.values())))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(_TOKEN.findall((text or "").lower()))
            counts[toxic].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
        terms = sorted(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(terms, pa.string()), **{n: pa.array([c[t] for t in terms], pa.int64()) for n, c in zip(("clean", "toxic"), counts, strict=True)}}
        )


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from at most ``TRAINING_TEXTS`` labelled texts of either class.

    Rows that :func:`held_out` names, and null ids or labels, take no part.  Without
    texts of both classes the model keeps its listed words and first weights.
    """
    usable = labels.where(~held_out(F.col(doc_id)) & F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
    usable = usable.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"))
    chosen = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS) for y in (0, 1)]
    # At most twice TRAINING_TEXTS rows of two numbers.
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sample = materialize(texts.join(chosen, "id").select("text", "toxic").distinct())
    n = dict(sample.groupBy("toxic").count().collect())
    if len(n) < 2:
        return Model()
    terms = sample.mapInArrow(_term_counts, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = F.col("clean") + 0.5, F.col("toxic") + 0.5
    ratio = F.log(toxic / (n[1] + 1)) - F.log(clean / (n[0] + 1))
    excess = ratio - 2 * F.sqrt(1 / clean + 1 / toxic)
    strong = terms.withColumn("excess", excess).where((ratio >= RATIO) & (F.col("excess") >= SURE_RATIO))
    # No more than the words of the sample, whose size is bounded.
    learned = {r.term: r.excess for r in strong.collect()}
    model = Model({t: w for t, w in learned.items() if t[-1] != "*"}, {t[:-1]: w for t, w in learned.items() if t[-1] == "*"})

    rows = sample.select("toxic", clause_strengths(F.col("text"), model).alias("x")).collect()
    x = np.array([[1.0, *r.x] for r in rows])
    model.weights = _logistic(x, np.array([r.toxic for r in rows]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, pulled towards the starting weights."""
    weights = START.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + pull * (weights - START)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(START)), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def clause_strengths(text: Column, model: Model) -> Column:
    """Strength of the attacks in a text, one number for each of ``KINDS``."""

    @F.arrow_udf("array<double>")
    def strengths(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model)
        for column in texts:
            yield pa.array([reader.clauses(t.as_py() or "") for t in column], pa.list_(pa.float64()))

    return strengths(text)


def toxicity(text: Column, model: Model) -> Column:
    """Probability that a text is toxic; a null or empty text gets that of a text without attacks."""
    kinds = clause_strengths(text, model)
    bias, *weights = map(float, model.weights)
    pairs = F.zip_with(kinds, F.array(*map(F.lit, weights)), lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(pairs, F.lit(bias), lambda total, x: total + x)))

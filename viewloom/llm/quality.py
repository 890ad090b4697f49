"""Text quality from weak labels: many rough rules, weighed by how they agree.

Each rule votes good, bad or abstains on a text.  Expectation-maximisation over
the vote patterns of all texts estimates how accurate each rule is, without any
true labels.  The resulting probabilities label a bounded sample of texts, and a
linear scorer over hashed features of these learns to judge texts by themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.llm.hashing import SpanHasher, chunks, mix, text_bytes, word_spans
from viewloom.session import materialize

FEATURES = 512
SAMPLE = 8000
# Rules abstain on texts with fewer words.
FEW_WORDS = 20

# Classes of bytes: blank, line end, capital, small letter (and all beyond ASCII), digit,
# sentence mark, other sign.
BLANK, LINE, CAPITAL, SMALL, DIGIT, MARK, SIGN = range(7)


def _classes() -> np.ndarray:
    of = np.full(256, SIGN, np.int64)
    of[:33], of[10], of[128:] = BLANK, LINE, SMALL
    of[ord("A"):ord("Z") + 1], of[ord("a"):ord("z") + 1], of[ord("0"):ord("9") + 1] = CAPITAL, SMALL, DIGIT
    of[[ord(c) for c in ".,;:?!'\"()-"]] = MARK
    return of


CLASSES = _classes()

# Rules: name, bad from, good up to (or the reverse where bad lies below), on shares of a text.
RULES = (
    ("capitals", 0.5, 0.2),     # capitals among letters
    ("signs", 0.05, 0.015),     # signs that prose does not use, among bytes
    ("same_word", 0.15, 0.03),  # words equal to the one before
    ("repeats", 0.6, 0.35),     # word pairs that the text had before
    ("unended", 0.03, 0.01),    # marks repeated at once, among bytes
    ("letters", 0.75, 0.88),    # letters among bytes that are not blank
    ("word_size", 14.0, 9.0),   # mean bytes in a word
)


def describe(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rules judge with the number of words, and hashed features, of each text."""
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    kind = CLASSES[data]
    count = np.bincount(text * 7 + kind, minlength=7 * n).reshape(n, 7).astype(float)
    size = np.maximum(np.diff(offsets), 1)
    letters = count[:, CAPITAL] + count[:, SMALL]
    solid = np.maximum(size - count[:, BLANK] - count[:, LINE], 1)
    starts, ends, first = word_spans(data, offsets)
    words = np.maximum(np.diff(first), 1)
    of = np.repeat(np.arange(n), np.diff(first))
    word = SpanHasher(data)(starts, ends)
    follows = np.r_[False, of[1:] == of[:-1]] if len(of) else np.zeros(0, bool)
    same = follows & np.r_[False, word[1:] == word[:-1]] if len(of) else follows
    pair = mix(word + np.r_[np.uint64(0), word[:-1]] * np.uint64(3)) if len(of) else word
    order = np.lexsort((pair, of))
    again = np.zeros(len(of), bool)
    if len(of):
        again[order[1:]] = (pair[order[1:]] == pair[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
    double = np.r_[False, (kind[1:] == MARK) & (data[1:] == data[:-1]) & (text[1:] == text[:-1])] \
        if len(data) else np.zeros(0, bool)
    measures = np.stack([
        count[:, CAPITAL] / np.maximum(letters, 1), count[:, SIGN] / size,
        np.bincount(of, same, n) / words, np.bincount(of, again, n) / words,
        np.bincount(text, double, n) / size, letters / solid, solid / words], axis=1)
    # Hashed features: runs of three byte classes, and how each word relates to those before.
    turn = np.flatnonzero(np.r_[True, (kind[1:] != kind[:-1]) | (text[1:] != text[:-1])]) \
        if len(data) else np.zeros(0, np.int64)
    k, owner = kind[turn], text[turn]
    runs = k[2:] * 49 + k[1:-1] * 7 + k[:-2] if len(k) > 2 else np.zeros(0, np.int64)
    inside = owner[2:] == owner[:-2] if len(k) > 2 else np.zeros(0, bool)
    slots = np.concatenate((runs[inside], 343 + 2 * same + again))
    owners = np.concatenate((owner[2:][inside], of))
    slots = (mix(slots.astype(np.uint64) + np.uint64(1)) % np.uint64(FEATURES)).astype(np.int64)
    hashed = np.bincount(owners * FEATURES + slots, minlength=n * FEATURES).reshape(n, FEATURES)
    # A share says little about a few words, so it counts less there.
    return np.c_[measures, words], np.sqrt(hashed / (words + FEW_WORDS / 2)[:, None]).astype(np.float32)


def votes(measures: np.ndarray) -> np.ndarray:
    """Votes of all rules as one number per text: base-3 digits 0 bad, 1 abstains, 2 good."""
    out = np.zeros(len(measures), np.int64)
    for i, (_, bad, good) in enumerate(RULES):
        x = measures[:, i] if bad > good else -measures[:, i]
        out = out * 3 + np.where(x >= abs(bad) * np.sign(bad - good), 0,
                                 np.where(x <= abs(good) * np.sign(bad - good), 2, 1))
    return np.where(measures[:, -1] < FEW_WORDS, 3 ** len(RULES) // 2, out)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that texts with each vote pattern are good, by expectation-maximisation.

    Starts from the belief that most texts are good and that a rule seldom calls
    a good text bad, but misses most bad ones, as each knows one kind of flaw.
    This settles which of the two classes is which.
    """
    n = len(RULES)
    digits = (patterns[:, None] // 3 ** np.arange(n - 1, -1, -1)) % 3
    given = np.array([[[0.25, 0.05, 0.7]] * n, [[0.01, 0.09, 0.9]] * n])
    prior = np.array([0.15, 0.85])
    for _ in range(rounds):
        log = np.log(prior)[:, None] + np.stack(
            [np.log(given[c][np.arange(n), digits]).sum(1) for c in (0, 1)])
        belief = np.exp(log - log.max(0))
        belief /= belief.sum(0)
        weight = belief * counts
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        for c in (0, 1):
            for v in range(3):
                given[c, :, v] = ((digits == v) * weight[c][:, None]).sum(0) + 0.1
            given[c] /= given[c].sum(1, keepdims=True)
    return belief[1]


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights (the last is the constant) of a logistic scorer, by Newton steps."""
    x = np.c_[x, np.ones(len(x))].astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x.T * np.maximum(p * (1 - p), 1e-4)) @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _measured(batches, use):
    for b in batches:
        data, offsets = text_bytes(b.column(1))
        for i, j in chunks(offsets):
            yield use(b.slice(i, j - i), *describe(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]))


def score_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score, keep) of every row of ``docs`` (doc_id, text).

    The score is the probability that the text is good; ``keep`` is whether it is
    at least one half.  The rules' accuracies come from all texts, the scorer
    from about ``sample`` texts chosen by a hash of doc_id.  A null or empty text has
    score 0.  Repeated rows are judged alike.
    """
    def vote(batches):
        return _measured(batches, lambda b, m, _: pa.RecordBatch.from_arrays(
            [b.column(0), pa.array(votes(m))], names=["doc_id", "pattern"]))

    some = docs.where(F.length("text") > 0)
    voted = materialize(some.select("doc_id", "text").mapInArrow(vote, "doc_id bigint, pattern bigint"), "votes")
    patterns = voted.groupBy("pattern").count().toPandas()
    if not len(patterns):
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("keep"))
    belief = dict(zip(patterns["pattern"], estimate(patterns["pattern"].to_numpy(), patterns["count"].to_numpy())))
    share = min(1.0, sample / patterns["count"].sum())
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) < int(share * (1 << 30))

    def learn(batches):
        return _measured(batches, lambda b, m, x: pa.RecordBatch.from_arrays(
            [pa.array(votes(m)), pa.array([r.tobytes() for r in x], pa.binary())], names=["pattern", "x"]))

    rows = some.where(chosen).select("doc_id", "text").mapInArrow(learn, "pattern bigint, x binary").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, FEATURES)
    weights = fit(x, np.array([belief[p] for p in rows["pattern"]]))

    def judge(batches):
        def use(b, _, x):
            score = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -500, 500)))
            score = np.where(np.asarray(b.column(2).cast(pa.int8())).astype(bool), score, 0.0)
            return pa.RecordBatch.from_arrays([b.column(0), pa.array(score), pa.array(score >= 0.5)],
                                              names=["doc_id", "score", "keep"])
        return _measured(batches, use)

    filled = F.coalesce(F.length("text") > 0, F.lit(False))
    return docs.select("doc_id", "text", filled.alias("filled")) \
        .mapInArrow(judge, "doc_id bigint, score double, keep boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of the folder and whether to keep it."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"))

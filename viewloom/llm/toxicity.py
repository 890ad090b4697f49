"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target (who is addressed, as doer or as object),
negation, reporting verb, end of clause, end of sentence, or any other word.  Small
transducers mark each insult and threat with what its clause says about it: denied,
reported, aimed at someone.  Their composition is one machine that reads a sentence
forwards; another reads what it writes backwards, as the target may come last.  A harmful
verb is a threat only if it has a target for its object.  A text's score weighs its marked
matches, not its single words.

Which words insult or threaten is learned from labelled texts, with a few common
threats as a start; so are the weights of the marks.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.llm.sketches import sketch
from viewloom.session import materialize

# Input symbols.
OTHER, CLAUSE, SENTENCE, TARGET, OBJECT, NEGATION, REPORT = range(7)
INSULT, THREAT = 8, 16
# Marks that the transducers add to an insult or threat.
DENIED, REPORTED, AIMED = 1, 2, 4
INSULTS, VERBS = ([match | marks for marks in range(8)] for match in (INSULT, THREAT))
KINDS = INSULTS + VERBS

# Words of the grammar in English, German, French and Spanish.
TARGETS = "you your you're du ihr dein tu ton tú usted ustedes vosotros".split()
# Forms that are the object of a verb wherever they stand.
OBJECTS = "yourself yourselves dich dir euch toi te vous ti".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie ne jamais nunca jamás".split()
REPORTS = "said says wrote called quoted sagte sagt schrieb nannte disait écrit dijo dice escribió llamó".split()
THREATS = ("kill murder hurt stab shoot strangle destroy töten umbringen erschießen erwürgen verletzen "
           "tuer frapper étrangler détruire matar golpear apuñalar destruir").split()

# Labelled texts that the words and weights are learned from, at most (about).
SAMPLE = 20_000
# Words of more than STEM letters are also known without an ending of up to ENDING letters.
STEM, ENDING = 4, 2
NEGATION_REACH = 3


class Transducer:
    """States from 0, and arcs (state, symbol) -> (state, symbol); other symbols pass unchanged."""

    def __init__(self, arcs: dict, states: int):
        self.arcs, self.states = arcs, states

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.arcs.get((state, symbol), (state, symbol))


def compose(first: Transducer, second: Transducer, symbols) -> Transducer:
    """The machine that feeds what ``first`` writes to ``second``."""
    arcs = {}
    for a in range(first.states):
        for b in range(second.states):
            for symbol in symbols:
                to_a, written = first.step(a, symbol)
                to_b, out = second.step(b, written)
                arcs[a * second.states + b, symbol] = to_a * second.states + to_b, out
    return Transducer(arcs, first.states * second.states)


def _marker(mark: int, opens: tuple, closes: tuple, matches: list) -> Transducer:
    """Marks ``matches`` between an opening symbol and the next closing one."""
    arcs = {(0, o): (1, o) for o in opens} | {(1, c): (0, c) for c in closes}
    return Transducer(arcs | {(1, k): (1, k | mark) for k in matches}, 2)


def grammar() -> Transducer:
    """Negation, reported speech and an earlier target, composed."""
    arcs = {}
    for left in range(NEGATION_REACH + 1):
        for symbol in (OTHER, TARGET, OBJECT, REPORT, *KINDS):
            denied = symbol | DENIED if left and symbol in KINDS else symbol
            arcs[left, symbol] = max(left - 1, 0), denied
        arcs[left, NEGATION] = NEGATION_REACH, NEGATION
        arcs[left, CLAUSE], arcs[left, SENTENCE] = (0, CLAUSE), (0, SENTENCE)
    symbols = range(max(KINDS) + 1)
    machine = compose(Transducer(arcs, NEGATION_REACH + 1), _marker(REPORTED, (REPORT,), (SENTENCE,), KINDS), symbols)
    # Before a verb, "you" is who does it.
    for opens, matches in (((TARGET, OBJECT), INSULTS), ((OBJECT,), VERBS)):
        machine = compose(machine, _marker(AIMED, opens, (CLAUSE, SENTENCE), matches), symbols)
    return machine


TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[,;:]|[.!?\n]+")
SENTENCE_ENDS = re.compile(r"[.!?\n]")


def forms(word: str) -> list[str]:
    """The word, and what may be left of it without its ending (with a *)."""
    return [word, *[word[:n] + "*" for n in range(len(word), max(len(word) - ENDING, STEM) - 1, -1)]]


def terms_of(text: str) -> set[str]:
    """The forms of all words of a text."""
    return {form for word in set(re.findall(r"[^\W_]+", text.lower())) for form in forms(word)}


class Matcher:
    """Counts the marked matches of each kind in a text."""

    def __init__(self, insults):
        self.forwards, self.backwards = grammar(), _marker(AIMED, (TARGET, OBJECT), (CLAUSE, SENTENCE), KINDS)
        self.symbols = {w: s for s, ws in ((TARGET, TARGETS), (OBJECT, OBJECTS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in ws}
        self.symbols |= {w: THREAT for w in THREATS} | {w: INSULT for w in insults}
        self.finder = ahocorasick.Automaton()
        for w, s in self.symbols.items():
            if s >= INSULT:
                self.finder.add_word(w.rstrip("*"), len(w.rstrip("*")))
        self.finder.make_automaton()

    def symbol(self, token: str) -> int:
        if not token[0].isalnum():
            return CLAUSE if token[0] in ",;:" else SENTENCE
        return next((self.symbols[form] for form in forms(token) if form in self.symbols), OTHER)

    def read(self, tokens: list[str]) -> list[int]:
        """The marked insults and threats of one sentence."""
        written = [self.symbol(t) for t in tokens]
        for machine in (self.forwards, self.backwards):
            state = 0
            for i, symbol in enumerate(written):
                state, written[i] = machine.step(state, symbol)
            written.reverse()
        return [w for w in written if w in INSULTS or w in VERBS and w & AIMED]

    def evidence(self, text: str) -> list[float]:
        """Matches by kind on a log scale and, if there are any, the text's length on one."""
        counts = self.counts(text)
        return [*np.log1p(counts), math.log1p(len(text) / 100) if counts.any() else 0.0]

    def counts(self, text: str) -> np.ndarray:
        """Matches by kind; only sentences that hold a possible match are read word by word."""
        text, out, done = text.lower(), np.zeros(len(KINDS)), 0
        for end, size in self.finder.iter(text):
            start = end - size + 1
            if start < done or (start and text[start - 1].isalnum()):
                continue
            begin = max(text.rfind(c, done, start) for c in ".!?\n") + 1 or done
            close = SENTENCE_ENDS.search(text, start)
            done = close.end() if close else len(text)
            for match in self.read(TOKEN.findall(text, begin, done)):
                out[KINDS.index(match)] += 1
        return out


# Where fitting starts: what a match says before any label is seen, by its marks.
BEFORE = np.array([3.0 + (marks & AIMED > 0) - 2.5 * (marks & DENIED > 0) - 1.5 * (marks & REPORTED > 0)
                   for marks in KINDS])
# One match says less in a long text.
BEFORE = np.r_[BEFORE, -0.5]


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights by kind and a constant, drawn towards the beliefs that hold before any label."""
    x, before = np.c_[x, np.ones(len(x))], np.r_[BEFORE, -3.0]
    w, firm = before.copy(), np.eye(len(before))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x.T * (p * (1 - p))) @ x + firm
        step = np.linalg.solve(hessian, x.T @ (y - p) - (w - before))
        w += np.clip(step, -2, 2)
    return w


def learn_terms(texts: DataFrame) -> list[str]:
    """Terms that mark toxic texts among ``texts`` (text, toxic), strongest first.

    Copies of a text would lend all its words the same weight as its insults, so
    texts that share a smallest shingle hash count once.  All terms with enough evidence
    are returned; the size of the labelled sample bounds them.
    """
    for seed in (1, 2):
        least = F.array_min(F.transform(sketch(F.col("text"), 3), lambda h: F.xxhash64(h, F.lit(seed))))
        texts = texts.groupBy(least.alias("like"), "toxic").agg(F.min("text").alias("text")).drop("like")
    texts = materialize(texts, "texts")

    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for b in batches:
            for text, toxic in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                seen[toxic].update(terms_of(text))
        both = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(both, pa.string())] + [pa.array([seen[k][t] for t in both], pa.int64()) for k in (1, 0)],
            names=["term", "toxic", "clean"])

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return []
    usual = sizes[1] / (sizes[0] + sizes[1])
    counted = materialize(
        texts.select("text", "toxic").mapInArrow(count, "term string, toxic bigint, clean bigint")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "terms")
    # How unlikely chance is to gather a term in toxic texts, against the number of terms that it could.
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) / usual)
    strong = counted.where((F.col("toxic") > F.col("clean")) & (evidence > math.log(max(counted.count(), 1))))
    return [r["term"] for r in strong.orderBy(evidence.desc(), "term").collect()]


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) name the texts to learn from, of which a hash of
    doc_id chooses about ``sample``.  The score is the probability that a text is
    toxic; null and empty texts have that of a text without a match.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = int(min(1.0, sample / max(labels.count(), 1)) * (1 << 30))
    labels = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) < share)
    texts = docs.where("text is not null").select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")
    insults = learn_terms(texts)

    def match(batches):
        matcher = Matcher(insults)
        for b in batches:
            x = [matcher.evidence(t) for t in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), b.column(1)], names=["x", "toxic"])

    rows = texts.mapInArrow(match, "x array<double>, toxic int").toPandas()
    weights = fit(np.array(rows["x"].tolist()).reshape(-1, len(BEFORE)), rows["toxic"].to_numpy(float))

    def judge(batches):
        matcher = Matcher(insults)
        for b in batches:
            x = np.array([matcher.evidence(t or "") for t in b.column(1).to_pylist()]).reshape(-1, len(BEFORE))
            score = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id bigint, score double, predicted int")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the folder; the labels of a fifth are held out from learning."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~_held_out(F.col("doc_id")))
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")

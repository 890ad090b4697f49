"""Language identification by prediction by partial matching (PPM).

Each language has a context tree over three preceding symbols.  A symbol unseen
in a context costs an escape and is then looked up in the next shorter context,
down to a uniform one.  The statistics are frozen after training, so the exact code
length of every symbol is known beforehand, and a text's code length in a
language is a sum of table entries.  The shortest code names the language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.llm.hashing import chunks, text_bytes

UNKNOWN = "und"
BITS = 6
SYMBOL_COUNT = 1 << BITS
ORDER = 3


def _symbols() -> np.ndarray:
    """Symbol of each byte: letters without case, one for digits, one for all other ASCII; the rest UTF-8."""
    of = np.zeros(256, np.int32)
    for i in range(26):
        of[ord("a") + i] = of[ord("A") + i] = 1 + i
    of[ord("0"):ord("9") + 1] = 27
    of[0x80:0xC0] = 28 + (np.arange(0x80, 0xC0) & 31)
    of[0xC0:] = 63
    of[0xC4:0xE0], of[0xC2], of[0xC3] = 62, 60, 61
    return of


SYMBOLS = _symbols()


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte's symbol with the three before it in its text, as one number."""
    now = SYMBOLS[data]
    out = now.copy()
    starts = offsets[:-1]
    for back in range(1, ORDER + 1):
        before = np.zeros_like(now)
        before[back:] = now[:-back]
        for i in range(back):
            at = starts + i
            before[at[at < len(before)]] = 0
        out |= before << (BITS * back)
    return out


def count_grams(texts: DataFrame) -> pd.DataFrame:
    """(lang, gram, n) over all of ``texts`` (lang, text), counted in parallel.

    However large the corpus, a language has at most 64**4 different grams; natural
    text uses a small part of them.  These counts are what reaches the driver.
    """
    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            langs = np.array(b.column(0).to_pylist(), object)
            data, offsets = text_bytes(b.column(1))
            for i, j in chunks(offsets):
                part = offsets[i:j + 1] - offsets[i]
                found = grams(data[offsets[i]:offsets[j]], part)
                names, of = np.unique(langs[i:j].astype(str), return_inverse=True)
                of = np.repeat(of, np.diff(part))
                for k, name in enumerate(names):
                    code, n = np.unique(found[of == k], return_counts=True)
                    if name not in sums:
                        sums[name] = np.zeros(SYMBOL_COUNT ** (ORDER + 1), np.int32)
                    sums[name][code] += n.astype(np.int32)
        for name, n in sums.items():
            code = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(code), pa.string()), pa.array(code.astype(np.int32)),
                 pa.array(n[code].astype(np.int64))], names=["lang", "gram", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, gram int, n bigint") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()


class ContextTrees:
    """Code lengths in bits of every symbol after every context, for all languages at once."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        codes = np.sort(counts["gram"].unique()).astype(np.int64)
        wide = SYMBOL_COUNT ** ORDER
        self.codes = codes
        self.seen = np.zeros((len(codes), len(self.langs)), np.float32)
        self.escape = np.zeros((wide, len(self.langs)), np.float32)
        self.shorter = np.zeros((wide, len(self.langs)), np.float32)
        for k, lang in enumerate(self.langs):
            own = counts[counts["lang"] == lang]
            gram, n = own["gram"].to_numpy(np.int64), own["n"].to_numpy(np.float64)
            p = np.full(SYMBOL_COUNT, 1 / SYMBOL_COUNT)
            for order in range(ORDER):
                size = SYMBOL_COUNT ** (order + 1)
                c = np.bincount(gram % size, n, size)
                by_context = c.reshape(-1, SYMBOL_COUNT)
                total, kinds = by_context.sum(1), (by_context > 0).sum(1)
                away = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
                lower = np.tile(p, len(total) * SYMBOL_COUNT // len(p)).reshape(-1, SYMBOL_COUNT)
                p = np.where(by_context > 0, by_context / np.maximum(total + kinds, 1)[:, None],
                             away[:, None] * lower).ravel()
            context = gram >> BITS
            total, kinds = np.bincount(context, n, wide), np.bincount(context, minlength=wide)
            away = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            self.escape[:, k], self.shorter[:, k] = -np.log2(away), -np.log2(p)
            self.seen[:, k] = self.escape[codes >> BITS, k] + self.shorter[codes % wide, k]
            self.seen[np.searchsorted(codes, gram), k] = -np.log2(n / (total + kinds)[context])

    @classmethod
    def frozen(cls, state: dict) -> "ContextTrees":
        """Trees from the attributes of trained ones."""
        trees = cls.__new__(cls)
        vars(trees).update(state)
        return trees

    def table(self) -> np.ndarray:
        """Row of ``seen`` for each possible gram, or -1."""
        rows = np.full(SYMBOL_COUNT ** (ORDER + 1), -1, np.int32)
        rows[self.codes] = np.arange(len(self.codes))
        return rows

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Bits of each text in each language."""
        found = grams(data, offsets)
        row = table[found]
        bits = self.seen[row]
        new = np.flatnonzero(row < 0)
        bits[new] = self.escape[found[new] >> BITS] + self.shorter[found[new] % SYMBOL_COUNT ** ORDER]
        sums = np.zeros((len(offsets) - 1, len(self.langs)))
        some = np.flatnonzero(np.diff(offsets))
        if len(some):
            sums[some] = np.add.reduceat(bits, offsets[some], axis=0, dtype=np.float64)
        return sums


def identify(docs: DataFrame, learned: Column) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text, lang).

    Trains on the text and lang of the rows for which ``learned`` holds and lang is
    not null.  The score is the language's probability when all are equally
    likely beforehand.  A null text, one without a letter, and every text when
    there is nothing to learn from are 'und' with score 0.
    """
    counts = count_grams(docs.where(learned & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not len(counts):
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    frozen = docs.sparkSession.sparkContext.broadcast(vars(ContextTrees(counts)))

    def predict(batches):
        model = ContextTrees.frozen(frozen.value)
        table, names = model.table(), np.array([*model.langs, UNKNOWN], object)
        for b in batches:
            data, offsets = text_bytes(b.column(1))
            bits = [np.zeros((0, len(model.langs)))]
            for i, j in chunks(offsets, 1 << 19):
                bits.append(model.code_lengths(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], table))
            bits = np.concatenate(bits)
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
            known = np.asarray(b.column(2).cast(pa.int8())).astype(bool)
            best = np.where(known, bits.argmin(1), len(model.langs))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(names[best], pa.string()), pa.array(np.where(known, 1 / odds.sum(1), 0.0))],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text", letters.alias("letters")) \
        .mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of the folder; a third of the documents is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Severity grades of toxic documents by cumulative-link ordinal regression.

One weight for each text feature is shared by all thresholds between grades:
P(grade > k) = logistic(weights . features - threshold_k).  The expected
severity is the sum of these chances.

Features are runs of five bytes within a word, which catch stems in any
language whatever their endings.  Some speak for toxicity, others against it.
A document has a feature or has it not, so long texts are not toxic for their
length.  The model is fitted on a bounded sample of labelled documents; scoring
reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.session import materialize

from .arrow_text import SMALL_CHUNK_BYTES, text_chunks

SAMPLE_DOCUMENTS = 20_000
# The most features that speak for toxicity, and the most that speak against it.
FEATURES = 1_000
GRAM_BYTES = 5
SLOT_BITS = 20


# Every byte in lower case, ASCII other than letters and digits as a space.
PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)


def edged(text: Column) -> Column:
    """The text between spaces, so that its first and last words have edges."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, codes)`` of all runs of five bytes inside a word, the
    spaces at its edges included."""
    data = PLAIN[data]
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes = np.zeros(len(data) - GRAM_BYTES + 1, np.uint64)
    for i in range(GRAM_BYTES):
        codes = (codes << np.uint64(8)) | data[i : len(codes) + i]
    inside = np.ones(len(data), bool)
    for i in range(1, GRAM_BYTES):
        inside[np.maximum(offsets[1:] - i, 0)] = False
    inside[offsets[:-1][np.diff(offsets) >= GRAM_BYTES]] = True
    for i in range(1, GRAM_BYTES - 1):
        inside[: len(codes)] &= data[i : len(codes) + i] != 32
    at = np.flatnonzero(inside[: len(codes)])
    return at, codes[at]


@dataclass
class SeverityModel:
    """``features`` sorted by code, their ``weights`` and the thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def found(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """``(document, feature, documents)`` of each chunk, without repeats."""
        slots = np.zeros(1 << SLOT_BITS, bool)
        spread, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - SLOT_BITS)
        slots[(self.features * spread) >> shift] = True
        for first, last, data, offsets in text_chunks(texts, SMALL_CHUNK_BYTES):
            at, codes = grams(data, offsets)
            maybe = slots[(codes * spread) >> shift]
            at, codes = at[maybe], codes[maybe]
            feature = np.minimum(np.searchsorted(self.features, codes), max(len(self.features) - 1, 0))
            known = self.features[feature] == codes if len(self.features) else np.zeros(0, bool)
            document = np.searchsorted(offsets, at[known], side="right") - 1
            pairs = np.unique(document * max(len(self.features), 1) + feature[known])
            yield *np.divmod(pairs, max(len(self.features), 1)), last - first

    def chances(self, texts: pa.Array) -> np.ndarray:
        """For each text, the chance of a grade above each threshold."""
        scores = [np.bincount(d, self.weights[f], n) for d, f, n in self.found(texts)]
        return logistic(np.concatenate([*scores, np.zeros(0)])[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(row: np.ndarray, column: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 1000, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """``(weights, thresholds)`` of highest penalized likelihood (by Adam)
    for 0/1 features given as row and column numbers."""
    n_grades = int(grades.max(initial=0)) + 1
    if n_grades == 1 or (grades > 0).all():
        return np.zeros(n_features), np.full(max(n_grades - 1, 1), 30.0 if n_grades == 1 else -30.0)
    above = np.array([(grades > k).mean() for k in range(n_grades - 1)])
    first = -np.log(above / (1 - above))
    # Thresholds are a first one and positive gaps, so that they stay in order.
    x = np.concatenate([np.zeros(n_features), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    mean, square, n = np.zeros_like(x), np.zeros_like(x), len(grades)
    for step in range(1, steps + 1):
        weights, gaps = x[:n_features], np.exp(x[n_features + 1 :])
        thresholds = x[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column], n)
        over = np.column_stack([np.ones(n), logistic(score[:, None] - thresholds), np.zeros(n)])
        upper, lower = over[np.arange(n), grades], over[np.arange(n), grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance / n, lower * (1 - lower) / chance / n
        by_score = down - up
        by_threshold = np.array([up[grades == k + 1].sum() - down[grades == k].sum() for k in range(len(thresholds))])
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, by_score[row], n_features) + penalty * weights, by_gap[:1], by_gap[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return x[:n_features], x[n_features] + np.concatenate([[0], np.cumsum(np.exp(x[n_features + 1 :]))])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, features: int = FEATURES, grade_col: str = "toxic") -> SeverityModel:
    """A model of the grades in ``labels``, from ``docs(doc_id, text)``.

    ``grade_col`` holds whole numbers: 0 is not toxic, larger ones are ever
    worse.  There is one threshold for each grade above 0 that occurs, so labels
    that only say toxic or not have a single one.  Of a document labelled twice
    the worse grade counts.  Without toxic labels nothing is toxic.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id, and at most ``features`` features for toxicity and as many against it:
    those that tell the most documents apart.
    """
    graded = labels.select("doc_id", F.col(grade_col).cast("int").alias("toxic")).where("toxic is not null and doc_id is not null")
    chosen = graded.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = materialize(docs.select("doc_id", edged(docs["text"]).alias("text")).join(F.broadcast(chosen), "doc_id").select("toxic", "text").distinct(), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy() > 0
            for first, _, data, offsets in text_chunks(batch.column("text"), SMALL_CHUNK_BYTES):
                at, codes = grams(data, offsets)
                document = np.searchsorted(offsets, at, side="right") - 1
                pairs = np.unique(codes | (document.astype(np.uint64) << np.uint64(8 * GRAM_BYTES)))
                codes = pairs & np.uint64((1 << 8 * GRAM_BYTES) - 1)
                codes, where = np.unique(codes, return_inverse=True)
                marked = toxic[first + (pairs >> np.uint64(8 * GRAM_BYTES)).astype(np.int64)]
                columns = codes.astype(np.int64), np.bincount(where, marked).astype(np.int64), np.bincount(where).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["code", "toxic", "n"])

    totals = texts.agg(F.count("*"), F.count_if(F.col("toxic") > 0)).first()
    n_clean, n_toxic = totals[0] - totals[1], totals[1]
    share = F.col("toxic") / max(n_toxic, 1) - (F.col("n") - F.col("toxic")) / max(n_clean, 1)
    counts = texts.mapInArrow(count, "code long, toxic long, n long").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    counts = materialize(counts.select("code", "toxic", "n", share.alias("share")), "feature-counts")
    # Nine in ten documents with a feature for toxicity are toxic.  One against
    # it is in ten times fewer toxic documents than it would be by chance.
    speaks_for = counts.where("toxic >= 3 and toxic >= 0.9 * n").orderBy(F.desc("share"), "code").limit(features)
    by_chance = F.col("n") * n_toxic / max(n_clean + n_toxic, 1)
    against = counts.where((by_chance >= 10) & (F.col("toxic") <= 0.1 * by_chance)).orderBy("share", "code").limit(features)
    codes = np.sort(np.array([r["code"] for r in speaks_for.union(against).collect()], np.int64)).astype(np.uint64)
    bare = SeverityModel(codes, np.zeros(len(codes)), np.zeros(1))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for document, feature, n in bare.found(batch.column("text")):
                lists += np.split(feature, np.searchsorted(document, np.arange(1, n)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(lists, pa.list_(pa.int32()))], ["toxic", "features"])

    rows = texts.mapInArrow(present, "toxic int, features array<int>").collect()
    sizes = np.array([len(r["features"]) for r in rows], np.int64)
    toxic = np.array([max(r["toxic"], 0) for r in rows], np.int64)
    grades = np.searchsorted(np.unique(np.append(toxic, 0)), toxic)
    column = np.array([f for r in rows for f in r["features"]], np.int64)
    return SeverityModel(codes, *fit_ordinal(np.repeat(np.arange(len(rows)), sizes), column, grades, len(codes)))


def score(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` as one column ``doc``, with ``severity`` and ``is_toxic``.

    ``is_toxic`` means that a grade above 0 is likelier than not.  A null or
    empty text has no features.
    """

    # Not to be computed again where ``is_toxic`` is filtered by.
    @F.arrow_udf("array<double>")
    def rate(texts: pa.Array) -> pa.Array:
        chances = model.chances(texts)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * chances.shape[1], chances.ravel())

    rated = docs.select(F.struct("*").alias("doc"), rate.asNondeterministic()(edged(docs[text_col])).alias("chances"))
    severity = F.aggregate("chances", F.lit(0.0), lambda total, chance: total + chance)
    return rated.select("doc", severity.alias("severity"), (F.col("chances")[0] >= 0.5).alias("is_toxic"))

"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each text is described by a few transformed statistics. For each label the mean and the
covariance over all labelled rows are taken, and the covariance is shrunk towards the
common one and its own average variance, which keeps it regular. A text's score is the
difference of the labels' Gaussian log densities, from Mahalanobis distances with
Cholesky factors that are worked out once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, utf8
from motorpool.llm.language import remainder
from motorpool.session import stored

FEATURES = ["length", "word_length", "line_length", "upper", "digits", "marks", "rare_marks", "stops", "distinct_words",
            "distinct_lines", "word_ends", "compression", "long_words"]
COMMON, OWN = 0.1, 0.02


def statistics(text: bytes | None) -> list[float]:
    """The statistics named in ``FEATURES`` of a whole UTF-8 text, each roughly Gaussian."""
    text = text or b""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = len(text), text.split(), text.split(b"\n")
    letters = count[65:91].sum() + count[97:123].sum() + count[128:].sum()
    marks = size - letters - count[48:58].sum() - count[9:14].sum() - count[32]
    plain = count[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum()
    share = lambda part, whole: float(np.log((part + 0.5) / (whole - part + 0.5 + 0.01 * whole)))
    ends = sum(1 for w in words if not (w[-1:].isalnum() or w[-1] > 127))
    return [float(np.log1p(size)), float(np.log1p(letters / max(1, len(words)))), float(np.log1p(len(words) / len(lines))),
            share(count[65:91].sum(), max(1, letters)), share(count[48:58].sum(), size), share(marks, size),
            share(marks - plain, size), share(count[46] + count[63] + count[33], len(words) + count[46] + count[63] + count[33]),
            len(set(words)) / max(1, len(words)) ** 0.9, len(set(lines)) / len(lines), share(ends, len(words)),
            len(zlib.compress(text[:0] if not text else b" ".join(words), 1)) / (size + 20), share(sum(len(w) > 15 for w in words), len(words))]


def described(text: Column) -> Column:
    """Array of the statistics of each text."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in utf8(texts)], pa.list_(pa.float64()))

    return of(text)


@dataclass
class Discriminant:
    """For each label: log prior less half the log determinant, mean, inverse Cholesky factor."""

    labels: dict[int, tuple[float, np.ndarray, np.ndarray]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; a label never seen has probability 0."""
        if len(self.labels) < 2:
            return np.full(len(x), 1.0 if 1 in self.labels else 0.0)
        density = {k: base - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) for k, (base, mean, whiten) in self.labels.items()}
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, common: float = COMMON, own: float = OWN) -> Discriminant:
    """Fit to all rows of (features, label), label 0 or 1, with one pass of partial sums.

    ``common`` is the weight of both labels' joint covariance in each one's own, ``own``
    that of a multiple of the identity.
    """
    x = [F.col("features")[i] for i in range(len(FEATURES))]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    rows = labelled.groupBy("label").agg(F.count("*"), *[F.avg(v) for v in x], *[F.covar_pop(x[i], x[j]) for i, j in pairs]).collect()
    total = sum(r[1] for r in rows)
    moments = {}
    for r in rows:
        spread = np.zeros((len(x), len(x)))
        for (i, j), v in zip(pairs, r[2 + len(x):]):
            spread[i, j] = spread[j, i] = v
        moments[int(r[0])] = r[1], np.array(r[2:2 + len(x)]), spread
    joint = sum((n * spread for n, _, spread in moments.values()), np.zeros((len(x), len(x)))) / max(1, total)
    labels = {}
    for label, (n, mean, spread) in moments.items():
        shrunk = (1 - common - own) * spread + common * joint + own * (np.trace(joint) / len(x) + 1e-6) * np.eye(len(x))
        factor = np.linalg.cholesky(shrunk)
        labels[label] = float(np.log(n / total) - np.log(np.diag(factor)).sum()), mean, np.linalg.inv(factor)
    return Discriminant(labels)


def score(model: Discriminant, features: Column) -> Column:
    """Probability that a text with these features has label 1."""

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(model.scores(np.array(rows.to_pylist(), float).reshape(-1, len(FEATURES))), pa.float64())

    return scored(features)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, label).

    Null and empty texts have statistics like any other text and so a score. Labels that
    are null or name no document are left out; with no label of a kind left, the other
    kind is certain. Rows that repeat a doc_id are each scored.
    """
    features = stored(docs.select("doc_id", described(F.col("text")).alias("features")), "text-statistics")
    model = fit(features.join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id"))
    return features.select("doc_id", score(model, F.col("features")).alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labels."""
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    labels = corpus_table(spark, tables, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = classify(corpus_table(spark, tables, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

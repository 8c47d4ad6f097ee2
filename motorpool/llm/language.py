"""Language identification with a string kernel.

Two texts are compared by the character n-grams they share: the blended-spectrum
presence kernel counts the n-grams of several lengths that occur in both, however often,
and is normalised by how many each text has. Nyström landmarks - a few training texts -
stand for all others, and kernel ridge regression fits one scorer for each language
against the rest. A batch of texts is scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, hand_back_memory, prepare_workers

UNDETERMINED = "und"
LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 16
#: Bounds of the training sample and of the landmarks in it, for each language.
TEXTS_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 400, 50
BATCH = 64
#: Letters that share one presence row; more would fill its buckets and look like any language.
PIECE_LETTERS = 4096


@cache
def lower_letters() -> np.ndarray:
    """Code point to lower-case letter; 32 for whatever is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letters(text: str | None) -> np.ndarray:
    """The text's lower-case letters as code points, 32 for whatever is no letter."""
    return lower_letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]


def pieces(codes: np.ndarray) -> list[np.ndarray]:
    """``codes`` cut into equal pieces of about ``PIECE_LETTERS``; those without a letter are left out."""
    return [piece for piece in np.array_split(codes, max(1, round(len(codes) / PIECE_LETTERS))) if (piece != 32).any()]


def mark_ngrams(codes: np.ndarray, row: np.ndarray) -> None:
    """Set ``row`` to 1 at the bucket of each n-gram of a piece of text."""
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(codes) < n:
            break
        grams = grams[:len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1:] + np.uint32(n)
        if n in LENGTHS:
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            row[mixed >> np.uint32(16)] = 1


@dataclass
class LanguageModel:
    """weights: for each bucket, what its presence adds to each language's score."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """Language and score of each text, by the mean over its pieces."""
        present = np.zeros((BATCH, BUCKETS), np.float32)
        for at in range(0, len(texts), BATCH):
            for text in texts.slice(at, BATCH).to_pylist():
                parts = pieces(letters(text)) if self.languages else []
                values = np.zeros(len(self.languages))
                for start in range(0, len(parts), BATCH):
                    rows = present[:len(parts) - start]
                    rows[:] = 0
                    for row, piece in zip(rows, parts[start:]):
                        mark_ngrams(piece, row)
                    values += (rows @ self.weights / np.sqrt(rows.sum(axis=1, keepdims=True))).sum(axis=0)
                best = int(np.argmax(values)) if parts else -1
                yield (self.languages[best], float(np.clip((values[best] / len(parts) + 1) / 2, 0, 1))) if parts else (UNDETERMINED, 0.0)


def training_sample(labelled: DataFrame, per_language: int) -> list[tuple[str, np.ndarray]]:
    """About ``per_language`` rows of each language, as packed n-gram presence.

    Rows are drawn by a hash of their id and text. A row takes 8 KB however long its text: it
    holds the n-grams of the text's middle piece.
    """
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.2 * per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)

    @F.arrow_udf("binary")
    def presence(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            row, parts = np.zeros(BUCKETS, np.uint8), pieces(letters(text))
            if parts:
                mark_ngrams(parts[len(parts) // 2], row)
            out.append(np.packbits(row).tobytes() if parts else None)
        return pa.array(out, pa.binary())

    once = presence.asNondeterministic()  # else the filter below would mark each text again, in a second Python worker
    drawn = labelled.where(draw < share[F.col("lang")]).select("lang", draw.alias("draw"), once("text").alias("bits"))
    rows = sorted(((r[0], r[1], bytes(r[2])) for r in drawn.where("bits is not null").collect()))
    kept: dict[str, list[np.ndarray]] = {}
    for lang, _, bits in rows:
        if len(kept.setdefault(lang, [])) < per_language:
            kept[lang].append(np.frombuffer(bits, np.uint8))
    return [(lang, bits) for lang, some in kept.items() for bits in some]


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, landmarks: int = LANDMARKS_PER_LANGUAGE,
        ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on a bounded sample of rows with doc_id, text and lang.

    At most ``per_language`` texts of each language are learned from, the first
    ``landmarks`` of them as landmarks. With no labelled row the model knows no language.
    """
    sample = training_sample(labelled.where("lang is not null").select("doc_id", "text", "lang"), per_language)
    languages = sorted({lang for lang, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    unit = lambda bits: (x := np.unpackbits(bits, axis=-1).astype(np.float32)) / np.sqrt(x.sum(axis=-1, keepdims=True))
    seen = {lang: 0 for lang in languages}
    chosen = []
    for lang, bits in sample:
        seen[lang] += 1
        if seen[lang] <= landmarks:
            chosen.append(bits)
    marks = unit(np.stack(chosen))
    kernel = np.concatenate([unit(np.stack([b for _, b in sample[i:i + 100]])) @ marks.T for i in range(0, len(sample), 100)]).astype(float)
    target = np.where(np.array([lang for lang, _ in sample])[:, None] == np.array(languages), 1.0, -1.0)
    among = (marks @ marks.T).astype(float)
    weight = 1 / np.sqrt(target.clip(0).sum(axis=0) @ target.clip(0).T)[:, None]  # languages count alike
    left = (kernel * weight).T @ (kernel * weight) + ridge * among + 1e-9 * np.eye(len(among))
    solved = np.linalg.solve(left, (kernel * weight).T @ (target * weight))
    return LanguageModel(languages, (marks.T @ solved).astype(np.float32))


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct of the predicted language and its score (0 to 1) for each text.

    A text that is null or has no letter is undetermined, with score 0; so is every text
    if the model knows no language. Nothing but the text decides.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # 256 KB for each language

    @F.arrow_udf("struct<lang: string, score: double>")
    def languages(texts: pa.Array) -> pa.Array:
        found = list(shared.value.scores(texts))
        hand_back_memory()
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return languages.asNondeterministic()(text)  # else a filter on the result would classify each text again


def remainder(doc_id: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def with_languages(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with ``lang`` as predicted from the text.

    Learns from the rows of ``labelled`` (doc_id, text, lang), by default ``docs`` itself, that
    have a lang. Texts that are null or without a letter go. If no row has a lang, all others
    stay, as undetermined. Rows that repeat stay as they are, and so do other columns.
    """
    prepare_workers(docs.sparkSession)
    model = fit(docs if labelled is None else labelled)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(UNDETERMINED))
    return docs.withColumn("lang", predict(model, F.col("text"))["lang"]).where(F.col("lang") != UNDETERMINED)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = corpus_table(spark, tables, "documents").withColumn("held_out", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)))
    model = fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", predict(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

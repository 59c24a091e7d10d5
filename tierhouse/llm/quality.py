"""Text quality by the votes of similar labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.tables import read_table

#: Labelled documents that the classifier learns from and compares with, at most.
SAMPLE = 4000
#: Terms of each kind with the highest document frequency that span the semantic space.
TERMS = 2000
#: Numbers that runs of four letters are hashed to.
LETTER_RUNS = 1 << 15
DIMENSIONS = 64
FIT_BLOCK = 256
NEIGHBOURS = 15
#: Documents scored below this are rejected.
THRESHOLD = 0.3

#: Terms of one kind are runs of letters, which carry words and so what a text is about. Those of the other
#: kind are runs of three character classes, which carry its form. Characters listed here together are a class,
#: and all others are one too.
ALIKE = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    *(b" ", b"\n\r", b"\t\v\f", b".", b",", b"!", b"?", b"#", b"$", b"%", b"&", b"*", b"|", b"@"),
    *(b"<>", b"/\\", b"-_", b"=+", b"\"'`", b":;", b"()[]{}"),
)
_CLASSES = np.zeros(256, np.int32)
for _number, _group in enumerate(ALIKE, 1):
    _CLASSES[list(_group)] = _number
_BASE = len(ALIKE) + 1
_FORMS = _BASE**3
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint32)
#: Steps between no repetition and nothing but repetition.
REPEAT_STEPS = 9
#: Weights of what a text is about and of its repetition beside its form.
LETTER_WEIGHT = 0.6
REPEAT_WEIGHT = 0.7


def term_counts(text: bytes) -> np.ndarray:
    """How often each run of character classes, and then each hash of four letters, occurs in the whole text."""
    data = np.frombuffer(text, np.uint8)
    counts = np.zeros(_FORMS + LETTER_RUNS, np.int64)
    if len(data) >= 3:
        c = _CLASSES[data]
        counts[:_FORMS] = np.bincount((c[:-2] * _BASE + c[1:-1]) * _BASE + c[2:], minlength=_FORMS)
    if len(data) >= 4:
        c = _LOWER[data]
        run = (c[:-3] << 24) | (c[1:-2] << 16) | (c[2:-1] << 8) | c[3:]
        counts[_FORMS:] = np.bincount((run * np.uint32(2654435761)) >> 17, minlength=LETTER_RUNS)
    return counts


def repetition(text: bytes) -> tuple[float, float]:
    """Shares of words and of word triples that occurred earlier in the text."""
    words = text.lower().split()
    triples = max(0, len(words) - 2)
    return (
        1 - len(set(words)) / len(words) if words else 0.0,
        1 - len(set(zip(words, words[1:], words[2:]))) / triples if triples else 0.0,
    )


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Classifier:
    terms: np.ndarray
    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def features(self, counts: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        steps, forms = np.linspace(0, 1, REPEAT_STEPS), np.searchsorted(self.terms, _FORMS)
        near = [np.maximum(0, 1 - np.abs(r[:, None] - steps) * (REPEAT_STEPS - 1)) for r in repeats.T]
        weighed = np.log1p(counts) * self.rarity
        kinds = [_unit(weighed[:, :forms]), LETTER_WEIGHT * _unit(weighed[:, forms:])]
        return _unit(np.hstack([*kinds, *((REPEAT_WEIGHT * n).astype(np.float32) for n in near)]))

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Votes for label 1 among the nearest labelled documents, weighted by similarity."""
        if not len(self.labels) or not texts:
            return np.full(len(texts), self.prior)
        texts = [t or b"" for t in texts]
        counts = np.array([term_counts(t)[self.terms] for t in texts], np.float32)
        places = _unit(self.features(counts, np.array([repetition(t) for t in texts])) @ self.axes)
        cosines = places @ self.vectors.T
        nearest = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6) ** 4
        # The two sums round differently, which may take a unanimous vote just above 1.
        return np.minimum((weights * self.labels[nearest]).sum(1) / weights.sum(1), 1.0)


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [t or b"" for t in frame["text"]]
        counts = [term_counts(t) for t in texts]
        found = [np.flatnonzero(c) for c in counts]
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                "label": frame["label"],
                "terms": [f.astype("<i4").tobytes() for f in found],  # lists of numbers would fill the driver's memory
                "counts": [c[f].astype("<i4").tobytes() for c, f in zip(counts, found)],
                "repeats": [list(repetition(t)) for t in texts],
            }
        )


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Learn from ``labels`` (doc_id, label 0 or 1) over the texts of ``docs`` (doc_id, text).

    At most ``sample`` labelled documents are used, drawn by a hash of their ids, so reruns
    agree. Terms are weighed by rarity and reduced to the leading singular directions of
    the sample. Labels that are NULL or name no document are ignored. Without any label,
    every document scores 0.5.
    """
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = (
        texts.dropDuplicates(["doc_id"])
        .mapInPandas(_count_terms, "doc_id long, label double, terms binary, counts binary, repeats array<double>")
        .toPandas()
        .sort_values("doc_id")
    )
    if rows.empty:
        none = np.zeros(0)
        return Classifier(none.astype(int), none, none, none, none, 0.5)
    frequency = np.zeros(_FORMS + LETTER_RUNS, np.int64)
    for found in rows["terms"]:
        frequency[np.frombuffer(found, "<i4")] += 1
    kinds = ((0, frequency[:_FORMS]), (_FORMS, frequency[_FORMS:]))
    terms = np.concatenate([first + np.sort(np.argsort(-held, kind="stable")[:TERMS]) for first, held in kinds])
    column = np.full(len(frequency), -1)
    column[terms] = np.arange(len(terms))
    rarity = (np.log((1 + len(rows)) / (1 + frequency[terms])) + 1).astype(np.float32)
    labels_found = rows["label"].to_numpy(float)
    model = Classifier(terms, rarity, np.zeros(0), np.zeros(0), labels_found, float(labels_found.mean()))
    features = np.empty((len(rows), len(terms) + 2 * REPEAT_STEPS), np.float32)
    for start in range(0, len(rows), FIT_BLOCK):  # counts and their weights are held for few documents at once
        block = rows.iloc[start : start + FIT_BLOCK]
        counts = np.zeros((len(block), len(terms)), np.float32)
        for row, found, times in zip(counts, block["terms"], block["counts"]):
            at = column[np.frombuffer(found, "<i4")]
            row[at[at >= 0]] = np.frombuffer(times, "<i4")[at >= 0]
        features[start : start + FIT_BLOCK] = model.features(counts, np.array(block["repeats"].tolist()))
    basis = np.random.default_rng(0).normal(size=(features.shape[1], min(DIMENSIONS, *features.shape))).astype(np.float32)
    for _ in range(4):  # power iterations towards the leading singular vectors
        basis = np.linalg.qr(features.T @ (features @ basis))[0]
    model.axes = basis
    model.vectors = _unit(features @ basis)
    return model


def score_with(spark: SparkSession, model: Classifier, text: Column, block: int = 256) -> Column:
    """The classifier's score of a text column, computed in blocks of ``block`` documents.

    The model is broadcast: at most SAMPLE vectors of DIMENSIONS numbers, and an axis for each term.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = batch.tolist()
            parts = [shared.value.score(values[i : i + block]) for i in range(0, len(values), block)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return run(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _fit_from(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Classifier:
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that the classifier scores below the threshold."""
    return docs.where(score_with(spark, _fit_from(spark, docs, sf_dir), F.col("text")) >= THRESHOLD)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score from its text alone, and whether its label was kept from training."""
    docs = read_table(spark, sf_dir, "documents")
    score = score_with(spark, _fit_from(spark, docs, sf_dir), F.col("text"))
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

"""Scoring the quality of whole texts with a small byte-level convolutional network, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus_table

#: Bytes that a filter sees, and bytes from one chunk to the next.
WIDTH, STRIDE = 8, 3
FILTERS = 16
#: Distances at which a text is compared with itself; repeated words show there.
LAGS = range(2, 33)
SPAN = 48
#: Bytes that are filtered at once, so that memory does not grow with a text.
BLOCK = 1 << 16


@dataclass
class QualityNetwork:
    """Filters over overlapping chunks of bytes, each pooled to its strongest answer, and weights that combine them.

    Two further inputs are not learned: the largest and the mean share of bytes that
    repeat at one distance within a span.
    """

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def answers(self, text: np.ndarray) -> np.ndarray:
        """What each filter says to each chunk of the bytes."""
        chunks = (len(text) - WIDTH) // STRIDE + 1
        out = np.tile(self.bias, (chunks, 1))
        for k in range(WIDTH):
            out += self.filters[k][text[k:k + STRIDE * (chunks - 1) + 1:STRIDE]]
        return out

    def pooled(self, text: np.ndarray) -> np.ndarray:
        best = np.zeros(FILTERS, np.float32)
        for at in range(0, max(1, len(text) - WIDTH + 1), BLOCK):
            np.maximum(best, self.answers(text[at:at + BLOCK + WIDTH - 1]).max(0), out=best)
        return best

    def score(self, raw: bytes) -> float:
        text = as_bytes(raw)
        return float(sigmoid(np.concatenate([self.pooled(text), repetition(text)]) @ self.weights + self.offset))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def as_bytes(raw: bytes) -> np.ndarray:
    """The bytes of a text, with zeros behind a text shorter than a filter."""
    return np.frombuffer(raw.ljust(WIDTH, b"\0"), np.uint8)


def repetition(text: np.ndarray) -> np.ndarray:
    """The largest and the mean, over spans, of the share of bytes that return at the span's best distance, times 6."""
    shares = []
    for at in range(0, len(text), BLOCK):
        block = text[at:at + BLOCK + SPAN + LAGS[-1]]
        spans = (len(block) - LAGS[-1]) // SPAN
        if spans < 1:
            break
        head = block[:spans * SPAN].reshape(spans, SPAN)
        shares.append(np.max([(head == block[k:k + spans * SPAN].reshape(spans, SPAN)).mean(1) for k in LAGS], 0))
    all_ = np.concatenate(shares) if shares else np.zeros(1)
    return 6 * np.array([all_.max(), all_.mean()], np.float32)


def train(texts: list[bytes], good: np.ndarray, steps: int = 900, batch: int = 24, seed: int = 7) -> QualityNetwork:
    """Stochastic gradient descent (Adam) on the log loss; a filter learns from the chunk that answered strongest."""
    rng = np.random.default_rng(seed)
    net = QualityNetwork(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), np.zeros(FILTERS + 2, np.float32), 0.0)
    if not texts:
        return net
    data, repeats = [as_bytes(t) for t in texts], np.array([repetition(as_bytes(t)) for t in texts])
    net.weights[:FILTERS] = rng.normal(0, 0.3, FILTERS)
    parts = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    groups = [g for g in (np.flatnonzero(good == 0), np.flatnonzero(good == 1)) if len(g)]
    for step in range(1, steps + 1):
        slopes = [np.zeros_like(p) for p in parts]
        for k in np.concatenate([rng.choice(g, batch // len(groups)) for g in groups]):
            answers = net.answers(data[k])
            chunk = answers.argmax(0)
            best = answers[chunk, np.arange(FILTERS)]
            inputs = np.concatenate([np.maximum(best, 0), repeats[k]])
            error = (sigmoid(inputs @ parts[2] + parts[3][0]) - good[k]) / batch
            slopes[2] += error * inputs
            slopes[3] += error
            back = np.where(best > 0, error * parts[2][:FILTERS], 0)
            slopes[1] += back
            for w in range(WIDTH):
                slopes[0][w, data[k][chunk * STRIDE + w], np.arange(FILTERS)] += back
        rate = 0.03 * (1 - step / (steps + 1))
        for part, slope, (mean, square) in zip(parts, slopes, moments):
            slope += 1e-5 * part
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    net.offset = float(parts[3][0])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, most_chars: int = 20_000) -> QualityNetwork:
    """A network trained on at most ``most_rows`` labelled texts of at most ``most_chars`` characters.

    ``labels`` has doc_id and quality (0 or 1).  Labels are drawn by a hash of their doc_id, so the
    sample is the same on every run, and only the texts of the labels drawn are fetched.  Rows without
    a label or text are not used; without any rows, every text scores 0.5.  Of rows that
    repeat a doc_id one is used.
    """
    usable = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("drawn"))
    # a little more than needed, so that what the tasks send does not grow with their number
    share = min(1.0, 1.5 * most_rows / max(1, usable.count()))
    drawn = usable.where(F.col("drawn") <= share * (1 << 30)).groupBy("doc_id", "drawn").agg(F.min("quality").alias("quality")).orderBy("drawn", "doc_id").limit(most_rows).collect()
    good = docs.sparkSession.createDataFrame([(r["doc_id"], r["quality"]) for r in drawn], usable.select("doc_id", "quality").schema)
    rows = docs.select("doc_id", "text").where(F.char_length("text") <= most_chars).join(F.broadcast(good), "doc_id")
    sample = rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality")).orderBy("doc_id").collect()
    return train([r["text"].encode("utf-8", "replace") for r in sample], np.array([r["quality"] for r in sample], np.float32))


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """``docs`` with score, the probability that the text is good; a null text scores like an empty one.  A score column is replaced."""
    return docs.withColumn("score", quality_of(F.col("text"), network))


def quality_of(text: Column, network: QualityNetwork) -> Column:
    """The probability that a text is good."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([network.score(bytes(t or b"")) for t in part], dtype=float)

    return score(text.cast("binary"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_table(spark, folder, "labels").where(~held_out())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a network that has seen none of the held-out labels."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, folder)))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

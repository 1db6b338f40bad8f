"""Quality scores from document statistics by random Fourier features.

A text is reduced to a few statistics (lengths, shares of character classes,
repetition). Random cosine features of them approximate a Gaussian kernel, so
that ridge regression on them is a kernel method whose normal equations are
sums over rows: every task adds up its own and only the sums travel. An
isotonic fit turns the raw scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import as_bytes, text_slices
from paddock.sources.storage import shared_folder

FEATURES = 256
#: Of the labelled rows, one in so many calibrates; the others fit the ridge.
CALIBRATION = 4
BINS = 1000
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_DIGITS, _STOPS = b"0123456789", b".,;:?'\"()-"
_SYMBOLS = bytes(set(range(33, 127)) - set(_UPPER + _LOWER + _DIGITS + _STOPS))


def statistics(text: bytes) -> list[float]:
    """Statistics of a whole text, each of the order of 1; an empty text gives zeros."""
    size = len(text)
    if not size:
        return [0.0] * 13

    def share(of: bytes) -> float:
        return (size - len(text.translate(None, of))) / size

    words, lines = text.split(), text.split(b"\n")
    count = max(1, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.float64, count=len(words)) if words else np.zeros(1)
    return [
        np.log1p(size) / 5,
        np.log1p(len(lines)) / 2,
        lengths.mean() / 5,
        min(lengths.std() / 3, 5.0),
        len(set(words)) / count,
        len(set(lines)) / len(lines),
        4 * share(_UPPER),
        2 * share(_LOWER),
        4 * share(_DIGITS),
        10 * share(_SYMBOLS),
        10 * share(_STOPS),
        (lengths < 4).mean(),
        len(zlib.compress(text, 1)) / (size + 20),
    ]


@dataclass
class Kernel:
    """Random cosine features whose inner products approximate a Gaussian kernel."""

    width: float = 1.0
    features: int = FEATURES
    seed: int = 7

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        slopes = rng.normal(size=(rows.shape[1], self.features)) / self.width
        shifts = rng.uniform(0, 2 * np.pi, self.features)
        waves = np.sqrt(2 / self.features) * np.cos(rows @ slopes + shifts)
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)


def isotonic(places: np.ndarray, means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``means`` by weighted squares."""
    blocks: list[list[float]] = []
    for mean, weight in zip(means, weights):
        blocks.append([mean, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            last = blocks.pop()
            total = blocks[-1][1] + last[1]
            blocks[-1][0] = (blocks[-1][0] * blocks[-1][1] + last[0] * last[1]) / total
            blocks[-1][1], blocks[-1][2] = total, blocks[-1][2] + last[2]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` without its text and with an array of its ``statistics``."""
    frame = documents.withColumn("statistics", F.lit(None).cast("array<double>"))
    place = frame.columns.index("text")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = pa.array([statistics(t) for t in as_bytes(rows["text"])], pa.list_(pa.float64()))
            columns = [*rows.columns[:-1], found]
            names = rows.schema.names
            del columns[place]
            yield pa.RecordBatch.from_arrays(columns, names[:place] + names[place + 1 :])

    return frame.mapInArrow(measure, frame.drop("text").schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_quality(labelled: DataFrame, kernel: Kernel, ridge: float = 1e-4):
    """A scoring function learned from columns ``statistics`` and ``label`` (0 or 1)."""
    rows = labelled.where("label is not null").withColumn(
        "part", F.pmod(F.xxhash64("statistics"), F.lit(CALIBRATION)).cast("int")
    )

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kernel.features + 1, kernel.features + 2))
        for batch in batches:
            waves = kernel(_matrix(batch["statistics"])) if batch.num_rows else None
            if waves is not None:
                label = batch["label"].to_numpy(zero_copy_only=False)
                total += waves.T @ np.column_stack([waves, label])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    sums = (
        rows.where("part > 0").select("statistics", F.col("label").cast("double").alias("label"))
        .mapInArrow(add_up, "sums binary")
        .rdd.map(lambda r: np.frombuffer(r["sums"]))
        .treeAggregate(np.zeros((kernel.features + 1) * (kernel.features + 2)), np.add, np.add)
        .reshape(kernel.features + 1, kernel.features + 2)
    )
    count = sums[-1, -2]
    penalty = (ridge * count + 1e-6) * np.eye(len(sums))
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = np.clip(kernel(_matrix(batch["statistics"])) @ weights, -0.5, 1.5)
                bins = pa.array(np.round(raw * BINS).astype(np.int64))
                yield pa.RecordBatch.from_arrays([bins, batch["label"]], ["bin", "label"])

    bins = (
        rows.where("part = 0").select("statistics", F.col("label").cast("double").alias("label"))
        .mapInArrow(score, "bin bigint, label double")
        .groupBy("bin").agg(F.avg("label").alias("mean"), F.count(F.lit(1)).alias("n"))
        .orderBy("bin").collect()  # at most 2 * BINS + 1 rows
    )
    if not bins:
        known = sums[-1, -1] / count if count else 0.5
        return weights, np.array([0.0]), np.array([known])
    places = np.array([b["bin"] for b in bins]) / BINS
    fitted = isotonic(places, np.array([b["mean"] for b in bins]), np.array([b["n"] for b in bins], float))
    return weights, places, np.clip(fitted, 0.0, 1.0)


def quality_scores(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.3, kernel: Kernel = Kernel()
) -> DataFrame:
    """``documents`` without the text, plus score (0 to 1) and predicted (0 or 1).

    ``labels`` has doc_id and label; rows with a null in either are ignored, and
    each copy of a repeated label counts. Only the text goes into a score. Null
    and empty texts get the score that their zero statistics get. Without any
    label every score is 0.5.
    """
    shared_folder(documents.sparkSession)
    measured = text_statistics(documents.drop("score", "predicted")).checkpoint()
    known = measured.select("doc_id", "statistics").join(labels.select("doc_id", "label"), "doc_id")
    weights, places, fitted = fit_quality(known, kernel)
    frame = measured.withColumn("score", F.lit(0.0))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                raw = np.clip(kernel(_matrix(rows["statistics"])) @ weights, -0.5, 1.5)
                scores = pa.array(np.interp(raw, places, fitted), pa.float64())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], scores], rows.schema.names)

    scored = frame.mapInArrow(score, frame.schema).drop("statistics")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

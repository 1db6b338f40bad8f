"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its terms: its words and how they begin, so that inflected forms and
compounds meet in a common term. Terms are known by their hashes. Besides a weight, each has
a short vector, and each pair of terms adds the product of their vectors to the score.
An insult next to the mention of a group can so weigh more than both do alone.

The machine is fitted to a bounded sample of the labelled rows. Of their terms it uses
those that toxic texts hold more (or less) often than chance allows for so many terms.
All texts are then scored where they lie; nothing but the model travels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import as_bytes, text_slices
from paddock.llm.decontamination import words_of
from paddock.sources.storage import shared_folder

#: Labelled rows that the model is fitted to, about; of more, as many are chosen by hash.
SAMPLE_ROWS = 20_000
#: Terms that the model knows at most, those that tell the most first.
MOST_TERMS = 4096
FACTORS = 4
#: Bytes of a word's beginnings that are terms of their own.
BEGINNINGS = (4, 6)
#: Words whose terms a task remembers.
REMEMBERED_WORDS = 1_000_000


def terms_of(word: bytes) -> tuple[int, ...]:
    """64-bit hashes of a word and of its beginnings."""
    forms = [word, *(word[:size] + b"-" for size in BEGINNINGS if len(word) > size)]
    return tuple(xxhash.xxh3_64_intdigest(form) - (1 << 63) for form in forms)


class Remembered(dict):
    """Values of a function of words, computed once for words that come again."""

    def __init__(self, function: Callable[[bytes], tuple[int, ...]]):
        super().__init__()
        self.function = function

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = self.function(word)
        return found

    def of_text(self, text: bytes) -> set[int]:
        """The distinct values of all words of a text: runs of letters and digits, A-Z lower-cased."""
        return set(chain.from_iterable(map(self.__getitem__, set(words_of(text)))))


@dataclass
class Machine:
    """A fitted factorization machine: score of a set of known terms."""

    places: dict[int, int]
    base: float
    weights: np.ndarray  # one row for each term: its weight, then its vector

    def known(self, word: bytes) -> tuple[int, ...]:
        """Places of the terms of a word that the machine knows."""
        return tuple(self.places[t] for t in terms_of(word) if t in self.places)

    def __call__(self, held: list[set[int]]) -> np.ndarray:
        """Probability to be toxic for each text, given the places of its known terms."""
        terms, rows = flat(held)
        return chances(self.base + margins(self.weights, terms, rows, len(held))[0])


def flat(held: list[set[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All members of some sets, and the number of the set of each."""
    rows = np.repeat(np.arange(len(held)), [len(own) for own in held])
    return np.fromiter(chain.from_iterable(held), dtype=np.int64, count=len(rows)), rows


def chances(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def margins(weights: np.ndarray, terms: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's linear and pairwise scores together, and the sum of its terms' vectors."""
    own = weights[terms]
    sums = np.stack([np.bincount(rows, own[:, j], minlength=count) for j in range(own.shape[1])], axis=1)
    squares = np.bincount(rows, (own[:, 1:] ** 2).sum(axis=1), minlength=count)
    return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums[:, 1:]


def fit_machine(
    terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, count: int, penalty: float = 1e-4, rate: float = 0.05
) -> tuple[float, np.ndarray]:
    """Base and weights of the machine that best explains ``labels`` (0 or 1 for each row).

    ``terms`` (below ``count``) and ``rows`` are parallel: which terms each row holds.
    Steps follow the gradient until 50 of them no longer lower the loss by a thousandth.
    """
    share = labels.mean()
    weights = np.random.default_rng(3).normal(size=(count, 1 + FACTORS)) / 10
    weights[:, 0] = 0
    values = np.append(weights.ravel(), np.log(share / (1 - share)))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    losses: list[float] = []
    while len(losses) < 51 or min(losses[-50:]) < 0.999 * min(losses[:-50]):
        weights = values[:-1].reshape(count, -1)
        margin, sums = margins(weights, terms, rows, len(labels))
        margin += values[-1]
        loss = np.mean(np.logaddexp(0, margin) - labels * margin)
        losses.append(float(loss + penalty / 2 * (weights**2).sum()))
        pull = (chances(margin) - labels) / len(labels)
        own = pull[rows]
        slopes = [own, *(own[:, None] * (sums[rows] - weights[terms, 1:])).T]
        slopes = np.stack([np.bincount(terms, s, minlength=count) for s in slopes], axis=1) + penalty * weights
        step = np.append(slopes.ravel(), pull.sum())
        mean, spread = 0.9 * mean + 0.1 * step, 0.99 * spread + 0.01 * step**2
        done = len(losses)
        values = values - rate * mean / (1 - 0.9**done) / (np.sqrt(spread / (1 - 0.99**done)) + 1e-8)
    return float(values[-1]), values[:-1].reshape(count, -1)


def telling_terms(rows: DataFrame) -> list[int]:
    """Terms whose presence and label depend on each other, strongest first.

    ``rows`` has label (0 or 1) and terms. The likelihood ratio of a term must exceed
    what the greatest of so many ratios reaches by chance.
    """
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    n, toxic = float(totals["n"]), float(totals["toxic"] or 0)
    if not 0 < toxic < n:
        return []
    held = (
        rows.select("label", F.explode("terms").alias("term")).groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).where("n > 1").checkpoint()
    )

    def part(seen, total: float):
        """Contribution of one cell of the table of presence and label."""
        return lambda size: F.when(seen > 0, seen * F.log(seen * n / (size * total))).otherwise(0.0)

    with_, without = F.col("n"), n - F.col("n")
    ratio = 2 * (
        part(F.col("toxic"), toxic)(with_) + part(F.col("n") - F.col("toxic"), n - toxic)(with_)
        + part(toxic - F.col("toxic"), toxic)(without)
        + part(n - toxic - F.col("n") + F.col("toxic"), n - toxic)(without)
    )
    least = 2 * float(np.log(max(2, held.count())))
    best = held.withColumn("ratio", ratio).where(F.col("ratio") > least)
    return [r["term"] for r in best.orderBy(F.desc("ratio"), "term").limit(MOST_TERMS).collect()]


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> Machine:
    """A machine learned from doc_id and text of ``documents`` and doc_id and label of ``labels``.

    Rows with a null in either column of ``labels`` are ignored; labelled texts with
    equal terms and label count once. Without both labels, or without telling terms, the
    machine knows no term and gives every text the share of toxic labels (0 without any).
    """
    shared_folder(documents.sparkSession)
    known = labels.where("doc_id is not null and label is not null")
    known = known.select("doc_id", F.col("label").cast("int").alias("label"))
    share = sample / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Remembered(terms_of)
        for rows in text_slices(batches):
            found = [sorted(terms.of_text(t)) for t in as_bytes(rows["text"])]
            yield pa.RecordBatch.from_arrays(
                [rows["label"], pa.array(found, pa.list_(pa.int64()))], ["label", "terms"]
            )

    chosen = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    chosen = chosen.join(F.broadcast(known), "doc_id").select("label", "text")  # about ``sample`` rows
    rows = chosen.mapInArrow(describe, "label int, terms array<bigint>").distinct().checkpoint()
    terms = telling_terms(rows)
    if not terms:
        mean = rows.agg(F.avg("label")).first()[0] or 0.0
        return Machine({}, float(np.log((mean + 1e-9) / (1 - mean + 1e-9))), np.zeros((0, 1 + FACTORS)))
    places = {term: i for i, term in enumerate(terms)}
    useful = F.array_intersect("terms", F.array(*map(F.lit, terms)))
    fitted = rows.select("label", useful.alias("terms")).collect()
    held = flat([{places[t] for t in r["terms"]} for r in fitted])
    base, weights = fit_machine(*held, np.array([r["label"] for r in fitted], dtype=np.float64), len(terms))
    return Machine(places, base, weights)


def toxicity_scores(documents: DataFrame, machine: Machine, threshold: float = 0.3) -> DataFrame:
    """``documents`` without the text, plus score (0 to 1) and predicted (0 or 1).

    Only the text goes into a score. Null and empty texts, and those without a known
    term, get the machine's base score. Every row gives a row: repeated ones stay
    repeated, and an empty table stays empty. Columns of ``documents`` named score or
    predicted are replaced.
    """
    frame = documents.drop("score", "predicted").withColumn("score", F.lit(0.0))
    place = frame.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(shared.value.known)
        for rows in text_slices(batches):
            scores = shared.value([known.of_text(t) for t in as_bytes(rows["text"])])
            columns = [*rows.columns[:-1], pa.array(scores, pa.float64())]
            names = rows.schema.names
            del columns[place]
            yield pa.RecordBatch.from_arrays(columns, names[:place] + names[place + 1 :])

    scored = frame.mapInArrow(score, frame.drop("text").schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

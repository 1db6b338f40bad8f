"""The best documents for every item of a query set, found through sketches.

A term's share in a document's score is its weight times an impact that depends on
the document alone. The impacts of all terms of a document fold into a sketch: each
term is hashed to a coordinate, which keeps the greatest impact. Looking up an item's
terms in a sketch and adding up weight times coordinate gives a score that the
document cannot exceed. One matrix product does this for many documents and items.

Documents are then scored exactly in descending order of these bounds, until the next
bound lies below the score that an item's best documents have reached so far. Every
task keeps the best documents of its own part; only those are shuffled.

Two readings of the texts are needed for each block of items: one counts the documents
that hold each term, the other ranks.
"""

from __future__ import annotations

import math
import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from paddock.llm.batches import as_bytes, text_slices
from paddock.llm.decontamination import words_of

#: Coordinates of a sketch.
WIDTH = 4096
#: Documents whose sketches are held at once.
SKETCHES = 1024
#: Items, and bytes of their texts, that are searched for in one reading; more take several.
BLOCK_ITEMS, BLOCK_BYTES = 1000, 4 << 20
_SCALE = 1_000_000_000


@dataclass
class Collection:
    """What scores need to know of all documents: how many have terms, and their terms."""

    documents: int
    terms: int

    def impacts(self, counts: np.ndarray) -> np.ndarray:
        """Impact of each term of a document from its number of occurrences there."""
        length = 75 + 25 * int(counts.sum()) * self.documents // self.terms
        return _SCALE * counts // (1000 * counts + 12 * length)

    def weight(self, holders: int) -> int:
        """Weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


class Queries:
    """The terms of a block of items with their weights, repeats included."""

    def __init__(self, items: list[Counter], holders: dict[bytes, int], collection: Collection):
        weights = {term: collection.weight(n) for term, n in holders.items()}
        self.collection = collection
        self.terms = frozenset(weights)
        self.items = [{t: weights[t] * n for t, n in item.items() if weights.get(t)} for item in items]
        self.lookup = np.zeros((WIDTH, len(items)), dtype=np.float32)
        for i, item in enumerate(self.items):
            for term, weight in item.items():
                self.lookup[zlib.crc32(term) % WIDTH, i] += weight

    def bounds(self, sketches: np.ndarray) -> np.ndarray:
        """A score for each document and item that the exact one does not exceed."""
        return (sketches @ self.lookup).astype(np.float64) * 1.001 + 1  # above any rounding


def sketch(counts: Counter, impacts: np.ndarray) -> np.ndarray:
    """The greatest impact among the terms at each coordinate."""
    folded = np.zeros(WIDTH, dtype=np.int64)
    places = np.fromiter(map(zlib.crc32, counts), dtype=np.int64, count=len(counts)) % WIDTH
    np.maximum.at(folded, places, impacts)
    return folded


class Ranking:
    """The best documents of every item among those seen so far."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.best: list[list[tuple[int, bool, int]]] = [[] for _ in queries.items]

    def add(self, ids: list[int | None], texts: list[bytes]) -> None:
        sketches = np.zeros((len(texts), WIDTH), dtype=np.float32)
        known = []
        for i, text in enumerate(texts):
            counts = Counter(words_of(text))
            impacts = np.zeros(0, dtype=np.int64)
            if counts:
                impacts = self.queries.collection.impacts(np.fromiter(counts.values(), dtype=np.int64))
            sketches[i] = sketch(counts, impacts)
            known.append({t: v for t, v in zip(counts, impacts.tolist()) if t in self.queries.terms})
        bounds = self.queries.bounds(sketches)
        for item, best, bound in zip(self.queries.items, self.best, bounds.T):
            worst = -best[-1][0] if len(best) == self.top else 1
            near = np.flatnonzero(bound >= worst)
            for i in near[np.argsort(-bound[near], kind="stable")].tolist():
                if len(best) == self.top and bound[i] < -best[-1][0]:
                    break
                score = sum(weight * known[i].get(term, 0) for term, weight in item.items())
                if score:
                    insort(best, (-score, ids[i] is None, ids[i] or 0))
                    del best[self.top :]


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Items with the counts of their terms, in blocks of bounded size."""
    block: list[tuple[object, Counter]] = []
    held = 0
    for item, text in items.select("item_id", F.col("text").cast("string")).toLocalIterator():
        data = (text or "").encode("utf-8")
        if block and (len(block) == BLOCK_ITEMS or held + len(data) > BLOCK_BYTES):
            yield block
            block, held = [], 0
        block.append((item, Counter(words_of(data))))
        held += len(data)
    if block:
        yield block


def _holders(documents: DataFrame, terms: frozenset[bytes]) -> tuple[dict[bytes, int], Collection]:
    """How many documents hold each of the terms, and the size of the whole collection."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, filled, total = Counter(), 0, 0
        for rows in text_slices(batches):
            for text in as_bytes(rows["text"]):
                words = words_of(text)
                filled += bool(words)
                total += len(words)
                holders.update(terms.intersection(words))
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, *holders], pa.binary()),
            "documents": pa.array([filled, *holders.values()], pa.int64()),
            "terms": pa.array([total] + [0] * len(holders), pa.int64()),
        })

    counted = documents.select("text").mapInArrow(count, "term binary, documents bigint, terms bigint")
    rows = counted.groupBy("term").agg(F.sum("documents"), F.sum("terms")).collect()  # terms of a block
    found = {None if term is None else bytes(term): (n, total) for term, n, total in rows}
    collection = Collection(*found.pop(None, (0, 0)))
    return {term: found.get(term, (0, 0))[0] for term in terms}, collection


def search_items(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents of every item: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
    Scores follow BM25 in whole numbers: rare terms weigh more, repeats in a document
    count less and less, long documents are held to more. Only scores above 0 count;
    equal ones rank by ascending doc_id, a null doc_id last.

    Null and empty texts hold no term and are never found; an item without a known term
    gives no row. Repeated documents each take a rank. Every row of ``items`` is an item
    of its own, also one with a null or repeated item_id. Empty tables give an empty
    result; other columns are ignored. Items are the query set: blocks of them are sent
    to all tasks.
    """
    session = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    names = StructType([StructField("item", IntegerType()), StructField("item_id", items.schema["item_id"].dataType)])
    schema = "item int, doc_id bigint, score bigint"
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    result = None
    for block in _blocks(items):
        counts = [c for _, c in block]
        queries = Queries(counts, *_holders(texts, frozenset().union(*counts)))
        found = texts.mapInArrow(_ranker(session.sparkContext.broadcast(queries), top), schema)
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        named = session.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], names)
        part = ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")
        result = part if result is None else result.unionByName(part)
    if result is None:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return result


def _ranker(shared, top: int):
    """The task function that ranks its documents for all items of a block."""

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(shared.value, top)
        for rows in text_slices(batches):
            for start in range(0, rows.num_rows, SKETCHES):
                part = rows.slice(start, SKETCHES)
                ranking.add(part["doc_id"].to_pylist(), as_bytes(part["text"]))
        best = [(i, None if missing else doc, -score) for i, own in enumerate(ranking.best) for score, missing, doc in own]
        item, doc, score = zip(*best) if best else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
            ["item", "doc_id", "score"],
        )

    return rank

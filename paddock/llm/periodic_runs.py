"""Periodic runs of words: stretches that repeat their first words over and over.

A run of period q starts at two positions, q words apart, whose following words
agree for long. Suffixes of a text are therefore united into classes by decreasing
length of their common prefix (Kruskal's algorithm on the suffix array), and every
class keeps its positions in order. When two classes unite, some positions become
neighbours for the first time; if they are no farther apart than their common
prefix is long, the words between them repeat and are the seed of a run. Each run
is found from its first position, where no earlier word extends it.

Texts are independent rows, so nothing is shuffled. Most words of prose never
follow each other twice in a text; their suffixes leave the sort early, and only
what does repeat is united.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import as_bytes, text_slices

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
#: Positions up to which a class takes in another one by one instead of sorting anew.
FEW = 32


def suffix_order(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share a prefix with another one, in the order of their symbols.

    Returns their start positions and, for each, the position whose suffix comes
    directly before it in the order of all suffixes (-1 for the first). Suffixes that
    share fewer than ``least`` symbols with any other may be missing.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks = np.full(size + 1, -1, dtype=np.int64)  # nothing follows the last symbol
    heads = np.append(True, np.diff(symbols[order]) != 0)
    ranks[order] = np.maximum.accumulate(np.where(heads, np.arange(size), 0))
    length, open_, deep = 1, order, order
    while True:
        alone = np.append(True, np.diff(ranks[open_]) != 0)
        alone &= np.append(alone[1:], True)
        open_ = open_[~alone]
        if length <= least:
            deep = open_
        if not len(open_):
            break
        old, after = ranks[open_], ranks[np.minimum(open_ + length, size)]
        moved = np.argsort(old * (size + 1) + after + 1, kind="stable")
        open_, after = open_[moved], after[moved]
        places = np.arange(len(open_))
        group = np.append(True, np.diff(old) != 0)
        part = group | np.append(True, np.diff(after) != 0)
        begin = np.maximum.accumulate(np.where(group, places, 0))
        ranks[open_] = old + np.maximum.accumulate(np.where(part, places, 0)) - begin
        length *= 2
    suffixes = np.empty(size + 1, dtype=np.int64)
    suffixes[ranks] = np.arange(size + 1)
    suffixes[-1] = -1
    deep = deep[np.argsort(ranks[deep])]
    return deep, suffixes[ranks[deep] - 1]


def common_prefixes(symbols: list[int], places: list[int], others: list[int]) -> list[int]:
    """Length of the common prefix of the suffixes at each place (ascending) and its other.

    From one place to the next the length falls by at most their distance, so all
    comparisons together are linear. The last symbol must be unique.
    """
    found, shared, last = [], 0, 0
    for place, other in zip(places, others):
        shared = max(0, shared - place + last)
        if other >= 0:
            while symbols[place + shared] == symbols[other + shared]:
                shared += 1
        else:
            shared = 0
        found.append(shared)
        last = place
    return found


def new_neighbours(many: list[int], few: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs that are next to each other in the union of two ordered sets, one from each."""
    slots = [bisect(many, x) for x in few]
    for i, (x, slot) in enumerate(zip(few, slots)):
        if slot and (i == 0 or slots[i - 1] != slot):
            yield many[slot - 1], x
        if slot < len(many) and (i + 1 == len(few) or slots[i + 1] != slot):
            yield x, many[slot]


def periodic_runs(symbols: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period.

    A run has the smallest period that it can have, no symbol beside it extends it,
    and it is at least ``shortest`` symbols and ``repeats`` (2 or more) periods long.
    """
    if not len(symbols):
        return []
    least = min(max(shortest, repeats * q) - q for q in range(1, max(1, shortest) + 1))
    symbols = np.append(symbols, symbols.max() + 1)
    deep, before = suffix_order(symbols, least)
    if not len(deep):
        return []
    values = symbols.tolist()
    by_place = np.argsort(deep)
    prefixes = np.empty(len(deep), dtype=np.int64)
    prefixes[by_place] = common_prefixes(values, deep[by_place].tolist(), before[by_place].tolist())
    edges = np.flatnonzero(prefixes >= least)
    edges = edges[np.argsort(-prefixes[edges], kind="stable")]

    parents = list(range(len(deep)))
    classes = [[p] for p in deep.tolist()]

    def root(i: int) -> int:
        while parents[i] != i:
            parents[i] = i = parents[parents[i]]
        return i

    runs = []
    for edge, shared in zip(edges.tolist(), prefixes[edges].tolist()):
        a, b = root(edge - 1), root(edge)
        if len(classes[a]) < len(classes[b]):
            a, b = b, a
        many, few = classes[a], classes[b]
        for left, right in new_neighbours(many, few):
            period = right - left
            length = period + shared
            if period <= shared and length >= max(shortest, repeats * period):
                if not left or values[left - 1] != values[right - 1]:
                    runs.append((left, length, period))
        if len(few) <= FEW:
            for position in few:
                insort(many, position)
        else:
            many += few
            many.sort()
        parents[b], classes[b] = a, []
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without what runs repeat after their first period."""
    if runs:
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
    return b" ".join(words)


def runs_of_texts(
    texts: list[bytes], shortest: int, repeats: int
) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs and collapsed words of each text; all texts are searched together."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    bounds = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    symbols = np.fromiter((numbers[w] for own in words for w in own), dtype=np.int64, count=total)
    # Equal words of different texts differ, so no common prefix leaves a text.
    symbols += np.repeat(np.arange(len(texts)), sizes) * len(numbers)
    found = periodic_runs(symbols, shortest, repeats)
    owners = np.searchsorted(bounds + sizes, [start for start, _, _ in found], side="right")
    own: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for owner, (start, length, period) in zip(owners.tolist(), found):
        own[owner].append((start - int(bounds[owner]), length, period))
    for i, text in enumerate(words):
        yield own[i], collapsed(text, own[i])


def find_periodic_runs(documents: DataFrame, shortest: int = 6, repeats: int = 4) -> DataFrame:
    """Every document with its periodic runs of words.

    Words are what white space separates, numbered from 0. Returns doc_id, runs (an
    array of start, length and period by start, then period) and collapsed (the words
    joined by single blanks, each run cut to its first period). A run is at least
    ``shortest`` words and ``repeats`` periods long; what a run repeats may hold
    shorter runs of its own, and neighbouring runs may overlap.

    Null, empty and blank texts have no runs and collapse to an empty text. Every row
    gives a row: repeated ones stay repeated, a null doc_id stays null, an empty table
    stays empty, other columns are ignored. A text is searched whole, so a task needs
    memory for its longest one.
    """
    if repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = list(runs_of_texts(as_bytes(rows["text"]), shortest, repeats))
            flat = np.array([run for runs, _ in found for run in runs], dtype=np.int64).reshape(-1, 3)
            ends = np.cumsum([0] + [len(runs) for runs, _ in found])
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"],
                    pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()),
                        pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(RUN)),
                    ),
                    pa.array([text for _, text in found], pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )

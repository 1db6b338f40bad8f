"""Benchmark passages in a training corpus, found with suffix arrays.

The words of a shard of documents (a few megabytes of text) are laid end to
end, and the suffixes that can hold a benchmark passage are sorted by their
next words into a suffix array. Every suffix of the benchmark is then binary
searched in it, which gives all places where its window occurs; overlapping
places join into the longest verbatim matches.

Suffixes whose next words never follow each other in the benchmark cannot match
any window and are left out before sorting, so the arrays stay small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import as_bytes, text_slices
from paddock.sources.storage import shared_folder

WINDOW = 10
ADDED = [
    "n_words", "n_hit", "n_items", "items_sha256", "longest_match", "contaminated",
]
#: Benchmark text that is searched for at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
#: A-Z become lower case, other ASCII characters outside a-z and 0-9 become blanks.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


class Passages:
    """Every window of some benchmark items, as the keys of a suffix search."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                windows.setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.windows = sorted(windows)
        self.items = [sorted(windows[w]) for w in self.windows]
        sizes = np.array([len(w) for w in self.windows], dtype=np.int64)
        self.sizes = sizes
        self.shortest = int(sizes.min()) if len(sizes) else 0
        pairs = {w[i : i + 2] for w in self.windows for i in range(len(w) - 1)}
        base = len(self.vocabulary) + 1
        self.pairs = np.array(sorted(a * base + b for a, b in pairs), dtype=np.int64)
        self.base = base
        low = np.zeros((len(sizes), window), dtype=">u4")
        high = np.full((len(sizes), window), 0xFFFFFFFF, dtype=">u4")
        for i, w in enumerate(self.windows):
            low[i, : len(w)] = high[i, : len(w)] = w
        self.low, self.high = self._keys(low), self._keys(high)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions in ``ids`` and windows (by number) of all occurrences."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.windows) or not len(ids):
            return none, none
        # Words from each position on that follow each other somewhere in the benchmark.
        steps = ids[:-1] * self.base + ids[1:]
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, steps), len(self.pairs) - 1)
            linked = (self.pairs[at] == steps) & (ids[:-1] > 0) & (ids[1:] > 0)
        else:
            linked = np.zeros(len(steps), dtype=bool)
        breaks = np.append(np.flatnonzero(~linked), len(ids) - 1)
        starts = np.flatnonzero(ids > 0)
        reach = breaks[np.searchsorted(breaks, starts)] - starts + 1
        starts = starts[reach >= self.shortest]
        if not len(starts):
            return none, none
        padded = np.append(ids, np.zeros(self.window, dtype=ids.dtype))
        suffixes = self._keys(padded[starts[:, None] + np.arange(self.window)].astype(">u4"))
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        first = np.searchsorted(suffixes, self.low, side="left")
        last = np.searchsorted(suffixes, self.high, side="right")
        found = np.repeat(np.arange(len(first)), last - first)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        return starts[np.repeat(first, last - first) + rank], found


def _longest_run(hits: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hits.view(np.int8), [0]))))
    return int((edges[1::2] - edges[::2]).max()) if len(edges) else 0


def search_shard(
    texts: list[bytes], passages: Passages
) -> Iterator[tuple[np.ndarray, set[str]]]:
    """For each text: which of its words lie in a benchmark window, and the items hit."""
    lookup = passages.vocabulary.get
    docs = [[lookup(w, 0) for w in words_of(t)] for t in texts]
    sizes = np.array([len(d) + 1 for d in docs], dtype=np.int64)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    ids = np.zeros(int(bounds[-1]), dtype=np.int64)  # a 0 after each document ends its suffixes
    for begin, doc in zip(bounds, docs):
        ids[begin : begin + len(doc)] = doc
    starts, found = passages.search(ids)
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + passages.sizes[found], -1)
    covered = np.cumsum(edges) > 0
    owner = np.searchsorted(bounds, starts, side="right") - 1
    items: dict[int, set[str]] = {}
    for pair in np.unique(owner * max(1, len(passages.windows)) + found).tolist():
        doc, window = divmod(pair, len(passages.windows))
        items.setdefault(doc, set()).update(passages.items[window])
    for i, doc in enumerate(docs):
        yield covered[bounds[i] : bounds[i] + len(doc)], items.get(i, set())


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of bounded size; one block is held at a time."""
    block: list[tuple[str, bytes]] = []
    held = 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item, text in rows.where("item_id is not null and text is not null").toLocalIterator():
        data = text.encode("utf-8")
        if block and held + len(data) > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((item, data))
        held += len(data)
    yield block


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` (all columns) plus what they share with the benchmark.

    Adds n_words, n_hit (words inside any occurrence of a window of ``window``
    consecutive benchmark words; a shorter item is one window), n_items,
    items_sha256 (of the sorted item ids), longest_match (words of the longest
    verbatim passage) and contaminated. The benchmark is the query set: it is
    searched in blocks of bounded size against all documents, without a shuffle.

    Null and empty texts have no words and no hits. Items without an id or text
    are never found; rows with equal item ids count as one item. Repeated
    documents each get their row. Columns of ``documents`` with the names added
    here are replaced.
    """
    kept = documents.drop(*ADDED, "_hits", "_items")
    frame = kept.withColumns({
        "_hits": F.lit(None).cast("binary"),
        "_items": F.lit(None).cast("array<string>"),
        "n_words": F.lit(0).cast("long"),
        "n_hit": F.lit(0).cast("long"),
        "n_items": F.lit(0).cast("long"),
        "items_sha256": F.lit("").cast("string"),
        "longest_match": F.lit(0).cast("long"),
    })
    context = documents.sparkSession.sparkContext
    for number, block in enumerate(_benchmark_blocks(benchmark)):
        if number:
            shared_folder(documents.sparkSession)
            frame = frame.checkpoint()  # one block in memory at a time
        frame = frame.mapInArrow(_searcher(context.broadcast(Passages(block, window))), frame.schema)
    return frame.select(*kept.columns, *ADDED[:-1], (F.col("n_hit") > 0).alias("contaminated"))


def _searcher(shared: Broadcast):
    """The task function that adds one block's matches to those of earlier blocks."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            masks, items = [], []
            found = search_shard(as_bytes(rows["text"]), shared.value)
            for (mask, own), mask_0, own_0 in zip(
                found, rows["_hits"].to_pylist(), rows["_items"].to_pylist()
            ):
                masks.append(mask if mask_0 is None else mask | np.frombuffer(mask_0, dtype=bool))
                items.append(sorted(own.union(own_0 or ())))
            digests = [hashlib.sha256(",".join(i).encode()).hexdigest() for i in items]
            new = [
                pa.array([m.tobytes() for m in masks], pa.binary()),
                pa.array(items, pa.list_(pa.string())),
                pa.array([len(m) for m in masks], pa.int64()),
                pa.array([int(m.sum()) for m in masks], pa.int64()),
                pa.array([len(i) for i in items], pa.int64()),
                pa.array(digests, pa.string()),
                pa.array([_longest_run(m) for m in masks], pa.int64()),
            ]
            columns = rows.columns[: -len(new)] + new
            yield pa.RecordBatch.from_arrays(columns, rows.schema.names)

    return search

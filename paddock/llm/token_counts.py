"""Token counts under a byte-level byte-pair vocabulary, without encoding.

The number of tokens of a piece of text is its number of bytes minus the
number of merges applied to it. Merges are found with a heap of adjacent pairs
ordered by rank and a linked list of symbols, so a piece of n bytes costs
O(n log n) however long it is. Token identifiers are never produced.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import as_strings, text_slices

#: How byte-level vocabularies cut a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of at most so many characters have their counts remembered by a task.
REMEMBERED_CHARS = 32
REMEMBERED_PIECES = 500_000


def byte_symbols() -> dict[int, int]:
    """The printable characters that byte-level vocabularies write for bytes, to the bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: b for b in plain} | {256 + i: b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Ranks of the merges (symbols written as Latin-1 text) and the special strings of a file.

    The file is the JSON of a byte-level BPE tokenizer; other kinds raise.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    kind = (spec["model"].get("type"), (spec.get("pre_tokenizer") or {}).get("type"))
    if kind != ("BPE", "ByteLevel") or spec.get("normalizer"):
        raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
    names = byte_symbols()
    ranks: dict[tuple[str, str], int] = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[left.translate(names), right.translate(names)] = rank
    return ranks, [t["content"] for t in spec.get("added_tokens", [])]


def merged_length(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left of a piece once no adjacent pair can be merged."""
    size = len(symbols)
    parts: list[str | None] = list(symbols)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = [
        (ranks[pair], i, *pair)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= size or parts[j] != right:
            continue  # one of the two has been merged since
        merges += 1
        parts[i], parts[j] = left + right, None
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            if (rank := ranks.get((parts[i], parts[k]))) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[k]))
        if (h := before[i]) >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
            heapq.heappush(heap, (rank, h, parts[h], parts[i]))
    return size - merges


class Counter:
    """Counts tokens of texts, remembering the counts of short pieces."""

    def __init__(self, ranks: dict[tuple[str, str], int], special: list[str]):
        self.ranks = ranks
        self.known: dict[str, int] = {}
        self.pieces = regex.compile(PIECES).findall
        self.special = regex.compile(
            "|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) or r"(?!)"
        )

    def piece(self, piece: str) -> int:
        count = merged_length(piece.encode("utf-8").decode("latin-1"), self.ranks)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED_PIECES:
                self.known.clear()
            self.known[piece] = count
        return count

    def text(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        total, parts = 0, [text]
        if self.special.search(text):
            parts = self.special.split(text)
            total = len(parts) - 1
        for part in parts:
            pieces = self.pieces(part)
            counts = list(map(self.known.get, pieces))
            if None in counts:
                counts = [self.piece(p) if c is None else c for p, c in zip(pieces, counts)]
            total += sum(counts)
        return total


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is the path of a byte-level BPE file, read once where the
    query is built; its merges (one row per vocabulary entry, whatever the size
    of the corpus) go to the tasks as a broadcast. One row comes out per row
    that goes in: null and empty texts have 0 tokens, repeated rows stay
    repeated, a null doc_id stays null, other columns are ignored.
    """
    session = documents.sparkSession
    shared = session.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*shared.value)
        for rows in text_slices(batches):
            tokens = [counter.text(t) for t in as_strings(rows["text"])]
            sizes = pc.fill_null(pc.binary_length(rows["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], sizes, pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

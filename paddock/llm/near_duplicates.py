"""Near duplicates by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles, and its signature has one byte for
each of 72 hash functions. Signatures are split into 12 chunks of 6 symbols. If
two differ in at most 23 places, some chunk has at most one wrong symbol, so
both agree on that chunk with one symbol left out. Every document is therefore
listed under its 12 x 6 chunks with a gap, and all pairs within that distance
meet under a common key. At a similarity of 0.85, some chunk is close enough
for all but one in 60 million pairs.

Signatures of documents that meet are compared. Those that differ in no more places
than similar documents do are linked, and links form clusters of suspects.
Links are confirmed inside clusters on the full shingle sets, in blocks of
bounded size, and only as many links leave a task as its documents need to stay
connected. Documents with equal sets are one from the start, so groups of copies
cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.batches import as_bytes, text_slices
from paddock.llm.selection import row_key
from paddock.operators.graph import connected_components, join_unique
from paddock.sources.storage import shared_folder

CHUNKS, SYMBOLS = 12, 6
#: Shingles in a block of documents that are compared in one task.
BLOCK_SHINGLES = 400_000
#: Documents of a block whose signatures, or texts, are compared with each other.
BLOCK_SIGNATURES = 4096
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.random.default_rng(20).integers(1, 1 << 31, CHUNKS * SYMBOLS, dtype=np.uint32) * 2 + 1
_SHIFTS = np.random.default_rng(21).integers(0, 1 << 32, CHUNKS * SYMBOLS, dtype=np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit integers with every bit depending on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``width`` words.

    Words are runs of anything but blanks, A-Z lower-cased. A text of fewer
    words has one shingle, all of it; a text without words has none.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    data = np.frombuffer(data.tobytes().translate(_FOLD), dtype=np.uint8)
    edges = np.diff(_BLANK[data].view(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    firsts = np.searchsorted(starts, bounds)
    if not len(starts):
        return [np.zeros(0, dtype=np.uint64) for _ in texts]
    lengths = ends - starts
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, dtype=np.uint64))
    letters = data[~_BLANK[data]].astype(np.uint64) + np.uint64(1)
    words = _mixed(np.add.reduceat(letters * powers[place], np.cumsum(lengths) - lengths))
    padded = np.append(words, np.zeros(width, dtype=np.uint64))
    rolled = np.zeros(len(words), dtype=np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(0xC2B2AE3D27D4EB4F) + padded[i : i + len(words)]
    rolled = _mixed(rolled)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each hash function, from the smallest hash in the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(CHUNKS * SYMBOLS, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(values), 8192):
        part = values[i : i + 8192]
        least = np.minimum(least, ((part ^ _SHIFTS) * _ODD).min(axis=0))
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(24)).astype(np.uint8).tobytes()


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, its keys: every chunk with each of its symbols left out."""
    chunks = signatures.reshape(len(signatures), CHUNKS, SYMBOLS).astype(np.uint64)
    keys = np.empty((len(signatures), CHUNKS, SYMBOLS), dtype=np.uint64)
    number = np.arange(CHUNKS, dtype=np.uint64)
    for gap in range(SYMBOLS):
        packed = number * np.uint64(SYMBOLS) + np.uint64(gap)
        for i in range(SYMBOLS):
            if i != gap:
                packed = packed << np.uint64(8) | chunks[:, :, i]
        keys[:, :, gap] = packed
    return keys.reshape(len(signatures), -1)


def _describe(width: int):
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            sets = shingle_sets(as_bytes(rows["text"]), width)
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"], rows["row"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "row", "n_shingles", "digest", "signature"],
            )

    return describe


def _list_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        if rows.num_rows:
            data = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint8)
            keys = chunk_keys(data.reshape(rows.num_rows, -1))
            owner = np.repeat(rows["doc"].to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(owner)], ["key", "doc"]
            )


def confirmed_links(
    docs: np.ndarray, sets: list[np.ndarray], side: np.ndarray, share: int
) -> list[tuple[int, int]]:
    """Links that connect all documents whose sets are similar enough.

    Two documents are linked when 100 times their common shingles is at least
    ``share`` times those in either. ``side`` is the block of each document; if
    there are two blocks, only pairs across them are compared. Pairs that are
    connected already are left out of the result.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    order = np.argsort(docs, kind="stable")
    docs, side, sizes = docs[order], side[order], sizes[order]
    _, places = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    mark = np.zeros(int(places.max()) + 1, dtype=np.int32)
    group = np.arange(len(docs))
    across = len(np.unique(side)) > 1
    links = []
    for i in range(len(docs) - 1):
        later = slice(i + 1, None)
        open_ = group[later] != group[i]
        if across:
            open_ &= side[later] != side[i]
        if not open_.any():
            continue
        own = places[begins[i] : begins[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[places[begins[i + 1] :]], begins[later] - begins[i + 1])
        mark[own] = 0
        near = open_ & (100 * common >= share * (sizes[later] + sizes[i] - common))
        for j in (np.flatnonzero(near) + i + 1).tolist():
            if group[j] != group[i]:
                links.append((int(docs[i]), int(docs[j])))
                group[group == group[j]] = group[i]
    return links


def _confirm(width: int, share: int):
    def confirm(group: pa.Table) -> pa.Table:
        sets = shingle_sets(as_bytes(group["text"].combine_chunks()), width)
        links = confirmed_links(group["doc"].to_numpy(), sets, group["block"].to_numpy(), share)
        return pa.table({
            "src": pa.array([a for a, _ in links], pa.int64()),
            "dst": pa.array([b for _, b in links], pa.int64()),
        })

    return confirm


def most_apart(share: int) -> int:
    """Places in which signatures of documents with ``share`` percent in common may differ.

    Six standard deviations above what is to be expected; one such pair in a billion differs more.
    """
    places, apart = CHUNKS * SYMBOLS, 1 - share / 100
    return int(places * apart + 6 * (places * apart * (1 - apart)) ** 0.5)


def signature_links(
    groups: np.ndarray, docs: np.ndarray, signatures: np.ndarray, across: np.ndarray, sides: np.ndarray, most: int
) -> list[tuple[int, int]]:
    """Links that connect all documents of a group whose signatures differ in at most ``most`` places.

    Rows are sorted by group. Where ``across`` is set, only rows of different ``sides`` are
    compared. Pairs that are connected already are left out of the result.
    """
    _, labels = np.unique(docs, return_inverse=True)
    parents = list(range(len(docs)))

    def root(i: int) -> int:
        while parents[i] != i:
            parents[i] = i = parents[parents[i]]
        return i

    links = []
    firsts, step = np.arange(len(groups) - 1), 1
    while len(firsts := firsts[firsts + step < len(groups)]):
        firsts = firsts[groups[firsts] == groups[firsts + step]]
        open_ = firsts[(labels[firsts] != labels[firsts + step])]
        open_ = open_[~across[open_] | (sides[open_] != sides[open_ + step])]
        known = len(links)
        for part in np.array_split(open_, 1 + len(open_) // 100_000):
            near = part[(signatures[part] != signatures[part + step]).sum(axis=1) <= most]
            for i in near.tolist():
                a, b = root(labels[i]), root(labels[i + step])
                if a != b:
                    parents[b] = a
                    links.append((int(docs[i]), int(docs[i + step])))
        if len(links) > known:  # rows that are connected by now need no comparison
            roots = np.array(parents)
            while (roots[roots] != roots).any():
                roots = roots[roots]
            parents, labels = roots.tolist(), roots[labels]
        step += 1
    return links


def _compare(most: int):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("left", "ascending"), ("right", "ascending"), ("doc", "ascending")])
        key, left, right, doc, block = (rows[c].to_numpy() for c in ("key", "left", "right", "doc", "block"))
        fresh = np.append(True, (np.diff(key) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0))
        data = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint8).reshape(len(doc), -1)
        links = signature_links(np.cumsum(fresh), doc, data, left != right, block, most)
        return pa.table({
            "src": pa.array([a for a, _ in links], pa.int64()),
            "dst": pa.array([b for _, b in links], pa.int64()),
        })

    return compare


def _clusters(signatures: DataFrame, most: int) -> DataFrame:
    """Documents connected by near signatures: doc and cluster. Others are left out.

    Signatures are compared among the documents under a key. Of keys with the same
    documents one is enough; a key with very many is cut into blocks, and every pair of
    blocks is compared on its own.
    """
    met = (
        signatures.mapInArrow(_list_keys, "key bigint, doc bigint")
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key")))
        .where("n > 1")
        .checkpoint()
    )
    sets = met.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc")).alias("all"))
    single = sets.groupBy("n", "all").agg(F.min("key").alias("key")).select("key")
    blocks = (F.lit(1) + F.floor((F.col("n") - 1) / BLOCK_SIGNATURES)).cast("int")
    dealt = (
        met.join(single, "key", "left_semi").join(signatures, "doc")
        .withColumn("block", F.pmod(F.xxhash64("doc"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "key", "doc", "signature", "block",
            F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        )
    )
    tables = 1 + met.count() // (8 * BLOCK_SIGNATURES)
    links = (
        dealt.groupBy(F.pmod(F.xxhash64("key", "left", "right"), F.lit(tables)).alias("table"))
        .applyInArrow(_compare(most), "src bigint, dst bigint")
    )
    return connected_components(links).select(F.col("vertex").alias("doc"), F.col("component").alias("cluster"))


def near_duplicates(documents: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """Every document with its group of near duplicates.

    Documents are linked when their sets of ``width``-word shingles have a
    similarity of at least ``share`` percent; groups are what links connect.
    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group),
    kept (whether the row is that document) and row (the key of
    ``selection.row_key``).

    Null and empty texts have no shingles and are linked with nothing. Rows with
    equal doc_id count as one document. A row without a doc_id is kept unless
    its set equals that of a document with one. Other columns are ignored.
    """
    shared_folder(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        row_key().alias("row"),
    )
    described = texts.mapInArrow(
        _describe(width),
        "doc_id bigint, row bigint, n_shingles bigint, digest binary, signature binary",
    ).checkpoint()
    distinct = (
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "row", "n_shingles", "signature")).alias("best"))
        .select(
            "digest", F.col("best.doc_id").alias("doc"), F.col("best.row").alias("row"),
            F.col("best.n_shingles").alias("size"), F.col("best.signature").alias("signature"),
        )
        .checkpoint()
    )

    clusters = _clusters(distinct.select("signature", "doc"), most_apart(share))

    # Large clusters are cut into blocks, and every pair of blocks is compared in a task.
    members = distinct.join(clusters, "doc")
    totals = members.groupBy("cluster").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("n"))
    full = F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("n") / BLOCK_SIGNATURES)
    blocks = (F.lit(1) + F.floor(full)).cast("int")
    dealt = (
        join_unique(members.select("cluster", "doc", "row"), totals, "cluster")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "row", "doc", "cluster", "block",
            F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        )
    )
    links = (
        texts.join(dealt, "row")
        .select("text", "doc", "block", "cluster", "left", "right")
        .groupBy("cluster", "left", "right")
        .applyInArrow(_confirm(width, share), "src bigint, dst bigint")
    )
    groups = connected_components(links).select(F.col("vertex").alias("doc"), "component")
    named = distinct.select("digest", "doc").join(groups, "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component_id")
    )
    alone = described.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    grouped = described.where("n_shingles > 0").join(named, "digest", "left")
    columns = ["doc_id", "n_shingles", "component_id", "row"]
    result = grouped.select(columns).unionByName(alone.select(columns))
    return result.withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    )

"""Repeated passages of a corpus, found by merging sorted runs of suffixes.

A passage is repeated if a string of ``length`` bytes also starts earlier, in a
document before or in the same one. Comparing the suffixes at every byte would
move the corpus a hundred times over, so suffixes are taken at anchors: in each
string of ``length`` bytes, the 16 bytes with the smallest hash. Equal strings
have the same anchor at the same place, so all of them meet there.

1. Strings in a row that share their anchor form a stretch. Each block of
   documents sends the hashes of its anchors and stretches. Stretches that are
   equal throughout are settled by their hashes: all but the first are repeated.
2. What is left are stretches with a common anchor that differ somewhere, as at
   the ends of a copied passage. Their suffixes from the anchor on are sorted
   in every block and exchanged as front-coded runs. A loser tree merges the
   runs and compares only bytes beyond prefixes it knows to be equal. Suffixes
   that share an anchor come out next to each other, and the strings around it
   are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import as_bytes, text_slices
from paddock.llm.selection import row_key
from paddock.sources.storage import new_folder, shared_folder

ANCHOR = 16
#: Longer texts are cut into overlapping pieces; places in a piece must fit the bits of _PLACE.
PIECE_BYTES = 4 << 20
_PLACE = np.uint64((1 << 24) - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def stretches(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Stretches of strings with a common anchor in each text.

    Arrays with one value for each stretch: document (its number), start of the
    first string, count of strings, shift from the start to the anchor, hash of
    the anchor and hash of the whole stretch.
    """
    if sum(map(len, texts)) <= PIECE_BYTES:
        return _piece_stretches(texts, length)
    found = []
    for document, text in enumerate(texts):
        # Every string starts in one piece and lies whole in it.
        for begin in range(0, len(text) - length + 1, PIECE_BYTES - length + 1):
            piece = _piece_stretches([text[begin : begin + PIECE_BYTES]], length)
            found.append(piece | {"document": piece["document"] + document, "start": piece["start"] + begin})
    if not found:
        return _piece_stretches([], length)
    return {k: np.concatenate([piece[k] for piece in found]) for k in found[0]}


def _piece_stretches(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The stretches of texts with at most ``PIECE_BYTES`` bytes together."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64)
    total = len(data)
    ends = np.repeat(np.cumsum(sizes), sizes)
    whole = np.flatnonzero(np.arange(total) + length <= ends)
    none = np.zeros(0, dtype=np.int64)
    if not len(whole):
        return {k: none for k in ("document", "start", "count", "shift", "anchor", "stretch")}
    grams, width = _mixed(data + np.uint64(1)), 1
    hashes = {}
    while 2 * width <= 64:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + grams[width:]
        width *= 2
        if width in (ANCHOR, 64):
            hashes[width] = grams
    least = _mixed(hashes[ANCHOR]) & ~_PLACE | np.arange(len(hashes[ANCHOR]), dtype=np.uint64)
    reach, covered = length - ANCHOR + 1, 1
    while 2 * covered <= reach:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < reach:
        least = np.minimum(least[: len(least) - (reach - covered)], least[reach - covered :])
    places = (least[whole] & _PLACE).astype(np.int64)
    new = np.flatnonzero((np.diff(places, prepend=-1) != 0) | (np.diff(whole, prepend=-2) != 1))
    count = np.diff(np.append(new, len(whole)))
    start, at = whole[new], places[new]
    last = start + count - 1 + length - 64
    parts = _mixed(hashes[64][start]) * np.uint64(3) + hashes[64][last] + count.astype(np.uint64)
    # The longest stretch holds every string that covers one anchor.
    for step in range(60, 2 * length - ANCHOR - 64, 60):
        parts = _mixed(parts) + hashes[64][np.minimum(start + step, last)]
    document = np.searchsorted(np.cumsum(sizes), start, side="right")
    return {
        "document": document, "start": start - (np.cumsum(sizes) - sizes)[document], "count": count,
        "shift": at - start, "anchor": _mixed(hashes[ANCHOR][at]), "stretch": _mixed(parts),
    }


class Run:
    """One sorted, front-coded run: the suffix at its head and what that shares with the last one out."""

    def __init__(self, shared: bytes, rests: list[bytes], items: list):
        self.coded = iter(zip(shared, rests, items))
        self.suffix, self.item, self.common = b"", None, 0
        self.advance()

    def advance(self) -> None:
        # The last suffix out was this head, so the coded prefix is shared with it.
        self.common, rest, self.item = next(self.coded, (-1, b"", None))
        self.suffix = self.suffix[: max(self.common, 0)] + rest


def front_code(suffixes: list[bytes]) -> tuple[bytes, list[bytes]]:
    """Sorted suffixes as lengths of prefixes shared with the one before, and the rests."""
    shared, rests, last = bytearray(), [], b""
    for suffix in suffixes:
        common = min(255, common_prefix(last, suffix, 0))
        shared.append(common)
        rests.append(suffix[common:])
        last = suffix
    return bytes(shared), rests


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    while known + 16 <= end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    while known < end and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, bytes, object]]:
    """All suffixes in order, each with the length of the prefix it shares with the one before.

    In the loser tree, every run knows how much its head shares with the last
    suffix out. Of two heads the one that shares more comes first; only equal
    ones are compared, from there on.
    """

    def play(a: Run, b: Run) -> tuple[Run, Run]:
        if a.common != b.common:
            return (a, b) if a.common > b.common else (b, a)
        if a.common < 0:
            return a, b
        common = common_prefix(a.suffix, b.suffix, a.common)
        if a.suffix[common : common + 1] > b.suffix[common : common + 1]:
            a, b = b, a
        b.common = common
        return a, b

    size = len(runs)
    losers: list[Run | None] = [None] * size
    for run in runs:
        run.common = min(run.common, 0)  # nothing is out yet
    winners: list[Run | None] = [None] * size + list(runs)
    leaf = {id(run): size + i for i, run in enumerate(runs)}
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else runs[0] if runs else None
    while best is not None and best.common >= 0:
        yield best.common, best.suffix, best.item
        best.advance()
        node = leaf[id(best)] // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _pairs(document: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Rows of 32-bit values packed into one binary for each run of equal documents."""
    new = np.flatnonzero(np.diff(document, prepend=-1) != 0)
    data = np.column_stack(values).astype(np.int32)
    bounds = np.append(new, len(document)).astype(np.int32) * (4 * len(values))
    packed = pa.Array.from_buffers(
        pa.binary(), len(new), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data.tobytes())]
    )
    return new, packed


def _first_of(*keys: np.ndarray) -> np.ndarray:
    """For sorted rows, the place of the first row with the same keys."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


_SENT = np.dtype([
    ("anchor", "<u8"), ("stretch", "<u8"), ("document", "<i4"), ("start", "<i4"),
    ("count", "u1"), ("shift", "u1"),
])


def _send_hashes(length: int, parts: int):
    """Blocks of documents to messages for the owners of anchor hashes.

    Of equal stretches in a block only the first is sent with its hashes; the
    others are repeated for certain and only their places go along.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=2 << 20):
            found = stretches(as_bytes(rows["text"]), length)
            ids = np.column_stack([rows["id"].to_numpy(), rows["row"].to_numpy()])
            _, rank = np.unique(ids, axis=0, return_inverse=True)
            own = rank.reshape(-1)[found["document"]]
            order = np.lexsort((found["start"], own, found["stretch"], found["anchor"]))
            found = {k: v[order] for k, v in found.items()}
            own = own[order]
            first = _first_of(found["anchor"], found["stretch"])
            again = (own != own[first]) | (found["start"] != found["start"][first])
            sent = first == np.arange(len(first))
            part = (found["anchor"] % np.uint64(parts)).astype(np.int64)
            out: dict[str, list] = {k: [] for k in ("part", "documents", "sent", "settled")}
            by_part = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[by_part], np.arange(parts + 1))
            for p in range(parts):
                own_rows = by_part[bounds[p] : bounds[p + 1]]
                if not len(own_rows):
                    continue
                used, number = np.unique(found["document"][own_rows], return_inverse=True)
                message = np.empty(len(own_rows), dtype=_SENT)
                for k in _SENT.names:
                    message[k] = found[k][own_rows] if k != "document" else number
                out["part"].append(p)
                out["documents"].append(ids[used].tobytes())
                out["sent"].append(message[sent[own_rows]].tobytes())
                places = np.empty(int(again[own_rows].sum()), dtype=_PLACES)
                for k in _PLACES.names:
                    places[k] = message[k][again[own_rows]]
                out["settled"].append(places.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["part"], pa.int32()), *[pa.array(out[k], pa.binary()) for k in list(out)[1:]]],
                list(out),
            )

    return send


_PLACES = np.dtype([("document", "<i4"), ("start", "<i4"), ("count", "u1")])


def _settle(messages: pa.Table) -> pa.Table:
    """An owner's answer for each document: repeated stretches and those still open."""
    ids, sent, settled, base = [], [], [], 0
    for documents, new, old in zip(*(messages[c].to_pylist() for c in ("documents", "sent", "settled"))):
        own = np.frombuffer(documents, dtype=np.int64).reshape(-1, 2)
        new, old = np.frombuffer(new, dtype=_SENT).copy(), np.frombuffer(old, dtype=_PLACES).copy()
        new["document"] += base
        old["document"] += base
        ids.append(own)
        sent.append(new)
        settled.append(old)
        base += len(own)
    ids, number = np.unique(np.concatenate(ids), axis=0, return_inverse=True)
    number = number.reshape(-1)
    rows, old = np.concatenate(sent), np.concatenate(settled)
    own = number[rows["document"]]
    order = np.lexsort((rows["start"], own, rows["stretch"], rows["anchor"]))
    rows, own = rows[order], own[order]
    first = _first_of(rows["anchor"], rows["stretch"])
    again = (own != own[first]) | (rows["start"] != rows["start"][first])
    leads = np.flatnonzero(first == np.arange(len(first)))
    anchors = rows["anchor"][leads]
    several = np.zeros(len(leads), dtype=bool)
    several[1:] |= anchors[1:] == anchors[:-1]
    several[:-1] |= anchors[1:] == anchors[:-1]
    tables = []
    for name, who, table in (
        ("gone", np.append(own[again], number[old["document"]]),
         np.column_stack([np.append(rows[k][again], old[k]).astype(np.int32) for k in ("start", "count")])),
        ("open", own[leads[several]],
         np.column_stack([rows[k][leads[several]].astype(np.int32) for k in ("start", "count", "shift")])),
    ):
        by_document = np.argsort(who, kind="stable")
        who, table = who[by_document], table[by_document]
        new, packed = _pairs(who, *table.T)
        keys = ids[who[new]]
        empty = pa.nulls(len(new), pa.binary())
        tables.append(pa.table({
            "id": keys[:, 0], "row": keys[:, 1],
            "gone": packed if name == "gone" else empty, "open": packed if name == "open" else empty,
        }))
    return pa.concat_tables(tables)


def _send_runs(length: int, parts: int):
    """Sorted, front-coded runs of the suffixes at open anchors."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "packed"):
            found: dict[int, list] = {}
            for i, row, packed, size, open_ in zip(*(rows[c].to_pylist() for c in ("id", "row", "packed", "n_bytes", "open"))):
                text = _unpack(packed, size)
                places = np.unique(np.frombuffer(b"".join(open_), dtype=np.int32).reshape(-1, 3), axis=0)
                for start, count, shift in places.tolist():
                    at = start + shift
                    suffix = text[at : start + count - 1 + length]
                    part = int.from_bytes(hashlib.blake2b(suffix[:ANCHOR], digest_size=4).digest(), "big") % parts
                    found.setdefault(part, []).append((suffix, text[start:at], i, row, start))
            out = []
            for part, items in found.items():
                items.sort()
                shared, rests = front_code([x[0] for x in items])
                out.append({
                    "part": part, "shared": shared, "rests": rests, "lefts": [x[1] for x in items],
                    "ids": [x[2] for x in items], "rows": [x[3] for x in items], "starts": [x[4] for x in items],
                })
            yield pa.RecordBatch.from_pylist(out, _RUNS)

    return send


_RUNS = pa.schema([
    ("part", pa.int32()), ("shared", pa.binary()), ("rests", pa.list_(pa.binary())),
    ("lefts", pa.list_(pa.binary())), ("ids", pa.list_(pa.int64())), ("rows", pa.list_(pa.int64())),
    ("starts", pa.list_(pa.int32())),
])
_RUNS_SQL = (
    "part int, shared binary, rests array<binary>, lefts array<binary>, ids array<bigint>, "
    "rows array<bigint>, starts array<int>"
)


def repeated_strings(items: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Strings of stretches with one anchor that start earlier, too: (id, row, start) of each.

    An item is (id, row, start, bytes of the whole stretch).
    """
    seen: dict[bytes, tuple[int, int, int]] = {}
    for i, row, start, text in sorted(items):
        for k in range(len(text) - length + 1):
            place = (i, row, start + k)
            if seen.setdefault(text[k : k + length], place) != place:
                yield place


def _merge(length: int):
    def merge(messages: pa.Table) -> pa.Table:
        runs = []
        for m in messages.to_pylist():
            items = list(zip(m["ids"], m["rows"], m["starts"], m["lefts"]))
            runs.append(Run(m["shared"], m["rests"], items))
        found: list[tuple[int, int, int]] = []
        group: list[tuple] = []
        for common, suffix, (i, row, start, left) in merge_runs(runs):
            if common < ANCHOR:
                if len(group) > 1:
                    found.extend(repeated_strings(group, length))
                group = []
            group.append((i, row, start, left + suffix))
        if len(group) > 1:
            found.extend(repeated_strings(group, length))
        places = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
        ids, who = np.unique(places[:, :2], axis=0, return_inverse=True)
        who, starts = who.reshape(-1), places[:, 2]
        new = np.flatnonzero((np.diff(who, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        counts = np.diff(np.append(new, len(starts)))
        first, packed = _pairs(who[new], starts[new], counts)
        keys = ids[who[new][first]]
        return pa.table({"id": keys[:, 0], "row": keys[:, 1], "gone": packed})

    return merge


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        texts = as_bytes(rows["text"])
        packed = [pa.compress(t, "zstd", asbytes=True) if t else b"" for t in texts]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], rows["id"], rows["row"], pa.array([len(t) for t in texts], pa.int64()),
             pa.array(packed, pa.binary())],
            ["doc_id", "id", "row", "n_bytes", "packed"],
        )


def _unpack(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size else b""


def _remove(length: int):
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "packed"):
            out = []
            for packed, size, gone in zip(*(rows[c].to_pylist() for c in ("packed", "n_bytes", "gone"))):
                text = _unpack(packed, size)
                places = np.frombuffer(b"".join(gone or ()), dtype=np.int32).reshape(-1, 2)
                edges = np.zeros(size + 1, dtype=np.int64)
                np.add.at(edges, places[:, 0], 1)
                np.add.at(edges, places[:, 0] + places[:, 1] - 1 + length, -1)
                removed = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~removed].tobytes()
                spans = int(np.count_nonzero(np.diff(removed.view(np.int8), prepend=0) == 1))
                out.append((int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array([x[k] for x in out], t) for k, t in
                       ((0, pa.int64()), (1, pa.int64()), (2, pa.string()), (3, pa.binary()))]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["n_bytes"], *columns],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return remove


def remove_repeated(documents: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the bytes of passages that occur earlier.

    Each byte in a string of ``length`` bytes (80 to 255) that also starts
    earlier is removed: in a document with a smaller doc_id, or earlier in the
    same one. Strings are judged on the input. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    remaining bytes; a cut may fall inside a character).

    Null and empty texts have no bytes. A null doc_id comes last in order. Rows
    with equal doc_id are ordered by a hash of their text; fully equal rows count
    as one document, and each gets its result. Other columns are ignored.
    """
    if not 80 <= length <= 255:
        raise ValueError(f"length must be 80 to 255, not {length}")
    spark = documents.sparkSession
    shared_folder(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        row_key().alias("row"), F.col("text").cast("string").alias("text"),
    )
    marks = (
        texts.select("id", "row", "text")
        .mapInArrow(_send_hashes(length, parts), "part int, documents binary, sent binary, settled binary")
        .groupBy("part").applyInArrow(_settle, "id bigint, row bigint, gone binary, open binary")
    )
    folder = new_folder(spark, "repeated-stretches")
    marks.write.parquet(folder)
    marks = spark.read.parquet(folder)

    packed = texts.mapInArrow(_pack, "doc_id bigint, id bigint, row bigint, n_bytes bigint, packed binary")
    opened = marks.where("open is not null").groupBy("id", "row").agg(F.collect_list("open").alias("open"))
    merged = (
        packed.join(opened, ["id", "row"])
        .select("id", "row", "packed", "n_bytes", "open")
        .mapInArrow(_send_runs(length, parts), _RUNS_SQL)
        .groupBy("part").applyInArrow(_merge(length), "id bigint, row bigint, gone binary")
    )
    gone = (
        marks.where("gone is not null").select("id", "row", "gone").unionByName(merged)
        .groupBy("id", "row").agg(F.collect_list("gone").alias("gone"))
    )
    return packed.join(gone, ["id", "row"], "left").select("doc_id", "n_bytes", "packed", "gone").mapInArrow(
        _remove(length),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
    )

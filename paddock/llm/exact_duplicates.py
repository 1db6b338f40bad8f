"""Exact duplicates by an exchange of compressed fingerprints.

Every block of documents sends the sorted 40-bit fingerprints of its texts to
the owners of their value ranges as Golomb-coded gaps, a few bytes for each
text. An owner merges what it gets and answers each block with one bit for each
fingerprint: seen more than once, or not. Only texts so suspected are shuffled
and compared byte by byte; all others are known to be unique.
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
from paddock.sources.storage import new_folder

FINGERPRINT_BITS = 40
_BLANKS = b" \t\n\x0b\x0c\r"
#: Fingerprints that an owner compares at once.
OWNED = 1_000_000


def golomb_encode(values: np.ndarray, span: int) -> tuple[int, bytes]:
    """Sorted distinct integers below ``span`` as Golomb-coded gaps: (parameter, bytes).

    The parameter is a power of two near the mean gap: each gap is its quotient
    in unary (ones, then a zero) and its remainder in so many bits.
    """
    if not len(values):
        return 0, b""
    bits = max(0, int(np.log2(max(1, span / len(values)))))
    gaps = np.diff(values, prepend=0).astype(np.int64)
    high = gaps >> bits
    ends = np.cumsum(high + 1 + bits)
    out = np.zeros(int(ends[-1]), dtype=np.uint8)
    starts = ends - (high + 1 + bits)
    edges = np.zeros(len(out) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + high, -1)
    out[np.cumsum(edges[:-1]) > 0] = 1
    for bit in range(bits):
        out[ends - 1 - bit] = (gaps >> bit) & 1
    return bits, np.packbits(out).tobytes()


def golomb_decode(count: int, bits: int, data: bytes) -> np.ndarray:
    """The ``count`` integers that ``golomb_encode`` has packed."""
    stream = np.unpackbits(np.frombuffer(data, dtype=np.uint8))
    zeros = np.flatnonzero(stream == 0).tolist()
    ends = np.empty(count, dtype=np.int64)  # of each unary part
    starts = np.empty(count, dtype=np.int64)
    at, z = 0, 0
    for i in range(count):
        while zeros[z] < at:
            z += 1
        starts[i], ends[i] = at, zeros[z]
        at = zeros[z] + 1 + bits
    gaps = ends - starts
    for bit in range(bits):
        gaps = (gaps << 1) | stream[ends + 1 + bit]
    return np.cumsum(gaps)


def _fingerprinter(owners: int):
    """The task function that normalises texts and packs each block's messages."""

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=16 << 20):
            originals = as_bytes(rows["text"])
            normal = [t.translate(None, _BLANKS) for t in originals]
            digests = [hashlib.sha256(t) for t in normal]
            prints = np.array(
                [int.from_bytes(d.digest()[:5], "big") for d in digests], dtype=np.int64
            )
            values, inverse, counts = np.unique(prints, return_inverse=True, return_counts=True)
            owner = (values * owners) >> FINGERPRINT_BITS
            bounds = np.searchsorted(owner, np.arange(owners + 1))
            messages = []
            for o in np.unique(owner).tolist():
                part = slice(bounds[o], bounds[o + 1])
                bits, data = golomb_encode(values[part], 1 << FINGERPRINT_BITS)
                messages.append({
                    "owner": o,
                    "size": int(bounds[o + 1] - bounds[o]),
                    "bits": bits,
                    "gaps": data,
                    "repeated": np.packbits(counts[part] > 1).tobytes(),
                })
            n = rows.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"],
                    pa.array([len(t.decode("utf-8", "replace")) for t in originals], pa.int64()),
                    pa.array(normal, pa.binary()),
                    pa.array([d.hexdigest() for d in digests], pa.string()),
                    rows["row"],
                    rows["place"],
                    pa.array([rows["place"][0].as_py()] * n, pa.int64()),
                    pa.array(owner[inverse], pa.int32()),
                    pa.array(inverse - bounds[owner[inverse]], pa.int32()),
                    pa.array([messages] + [None] * (n - 1), _MESSAGES),
                ],
                [
                    "doc_id", "n_chars", "normal", "text_sha256", "row", "place", "block", "owner",
                    "slot", "sent",
                ],
            )

    return fingerprint


_MESSAGES = pa.list_(pa.struct([
    ("owner", pa.int32()), ("size", pa.int32()), ("bits", pa.int32()),
    ("gaps", pa.binary()), ("repeated", pa.binary()),
]))
_MESSAGES_SQL = "array<struct<owner: int, size: int, bits: int, gaps: binary, repeated: binary>>"


def answer(messages: pa.Table) -> pa.Table:
    """An owner's answers: for each block, a bit for each fingerprint it has sent.

    Blocks without a repeated fingerprint get no answer.
    """
    parts = [
        golomb_decode(*m)
        for m in zip(*(messages[c].to_pylist() for c in ("size", "bits", "gaps")))
    ]
    again = [
        np.unpackbits(np.frombuffer(r, dtype=np.uint8))[: len(p)].astype(bool)
        for r, p in zip(messages["repeated"].to_pylist(), parts)
    ]
    values, inverse, counts = np.unique(
        np.concatenate(parts), return_inverse=True, return_counts=True
    )
    twice = counts > 1
    twice[inverse[np.concatenate(again)]] = True
    bits = np.split(twice[inverse], np.cumsum([len(p) for p in parts])[:-1])
    any_set = pa.array([bool(b.any()) for b in bits])
    answers = pa.table({
        "block": messages["block"],
        "owner": messages["owner"],
        "bitmap": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()),
    })
    return answers.filter(any_set)


def exact_duplicates(documents: DataFrame, owners: int | None = None) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when the same characters are left after deleting blanks
    (space and U+0009 to U+000D); null counts as empty. The longest original
    text stays, then the smallest doc_id (null last), then any one row of fully
    equal rows. Returns doc_id, keep_id, group_size, kept, text_sha256 (of the
    text without blanks) and row (the key of ``selection.row_key``).

    ``owners`` is the number of value ranges that fingerprints are dealt to. By default
    it grows with the documents, so that no owner holds much more than ``OWNED`` of them,
    and is at least the session's number of shuffle partitions. Normalised texts are
    written once to the shared folder, so that the fingerprints, the answers
    and the comparison all see the same blocks whatever happens to executors.
    """
    spark = documents.sparkSession
    owners = owners or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-documents.select("doc_id").count() // OWNED)
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    staged_at = new_folder(spark, "fingerprints")
    documents.select(
        "doc_id", F.col("text").cast("string").alias("text"),
        F.monotonically_increasing_id().alias("place"), row_key().alias("row"),
    ).mapInArrow(
        _fingerprinter(owners),
        f"doc_id {kind}, n_chars bigint, normal binary, text_sha256 string, row bigint, "
        f"place bigint, block bigint, owner int, slot int, sent {_MESSAGES_SQL}",
    ).write.parquet(staged_at)
    staged = spark.read.parquet(staged_at)

    answers_at = new_folder(spark, "repeated-fingerprints")
    (
        staged.where("sent is not null")
        .select("block", F.explode("sent").alias("m"))
        .select("block", "m.*")
        .groupBy("owner")
        .applyInArrow(answer, "block bigint, owner int, bitmap binary")
        .write.parquet(answers_at)
    )
    answers = spark.read.parquet(answers_at)

    byte = F.conv(F.hex(F.expr("substring(bitmap, 1 + slot div 8, 1)")), 16, 10).cast("int")
    suspected = F.coalesce(F.expr("bitmap is not null") & F.getbit(byte, 7 - F.col("slot") % 8).eqNullSafe(1), F.lit(False))
    marked = staged.drop("sent").join(answers, ["block", "owner"], "left").withColumn("suspected", suspected)
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("place")))
    groups = (
        marked.where("suspected")
        .groupBy("text_sha256", "normal")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .select("text_sha256", F.col("best.doc_id").alias("keep_id"), F.col("best.place").alias("keep_place"), "group_size")
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "row"]
    repeated = (
        marked.where("suspected")
        .select("doc_id", "row", "place", "text_sha256")
        .join(groups, "text_sha256")
        .withColumn("kept", F.col("place") == F.col("keep_place"))
        .select(columns)
    )
    single = marked.where("not suspected").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256", "row",
    )
    return single.unionByName(repeated)

"""Near-duplicate documents by SimHash, found at anchors of a covering code.

Two fingerprints of 64 bits that differ in few bits need not agree on any
fixed part. Here the bits form three segments, each read as a point of the
binary Golay code, whose codewords leave no point further than 3 bits away.
If two fingerprints differ in t bits, they differ in at most 2t/3 on some two
segments; a point halfway between them has a codeword pair within radius 3 a
segment, so both lie within that radius plus half of the difference of the same
pair. Every fingerprint is copied to all pairs that close, and compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickmart.llm import golay
from clickmart.llm.components import components
from clickmart.llm.texts import as_bytes, stored, unused

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))
HASHES_AT_ONCE = 1 << 16
CROWDED = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if over half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        shingles = (b" ".join(words[i : i + shingle_words]) for i in range(at, min(n, at + HASHES_AT_ONCE)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprinted(text: str, shingle_words: int):
    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(x, shingle_words) for x in as_bytes(texts)), pa.int64())

    return of(F.col(text))


def anchored(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (anchor, fingerprint) within the covering radius plus half of the distance on two segments."""
    spare = (2 * max_distance // len(SEGMENTS) + 1) // 2
    near = []
    for start, bits in SEGMENTS:
        points = prints.view(np.uint64) >> np.uint64(start) & np.uint64((1 << bits) - 1)
        index, anchor, distance = golay.anchors_within(points.astype(np.int64), golay.RADIUS + spare)
        near.append((index, anchor, np.maximum(0, distance - golay.RADIUS)))
    anchors, owners = [], []
    for pair, (one, two) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        (i, a, over_a), (j, b, over_b) = near[one], near[two]
        first, counts = np.searchsorted(j, i), np.bincount(j, minlength=len(prints))[i]
        left = np.repeat(np.arange(len(i)), counts)
        right = np.repeat(first, counts) + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        close = over_a[left] + over_b[right] <= spare
        left, right = left[close], right[close]
        anchors.append((pair << 24) + (a[left] << 12) + b[right])
        owners.append(i[left])
    return np.concatenate(anchors), prints[np.concatenate(owners)]


def linked(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints under the same key; `keys` are sorted.

    A pair already connected by earlier links adds none, so a crowd of near
    copies yields about one link for each.
    """
    root, found = np.arange(len(keys)), []
    at, apart = np.arange(len(keys)), 1
    while len(at := at[at < len(keys) - apart]) and len(at := at[keys[at] == keys[at + apart]]):
        close = np.bitwise_count((prints[at] ^ prints[at + apart]).view(np.uint64)) <= max_distance
        one = at[close]
        one = one[root[one] != root[one + apart]]
        if len(one):
            two = one + apart
            found.append((one, two))
            least = np.minimum(root[one], root[two])
            np.minimum.at(root, root[one].copy(), least)
            np.minimum.at(root, root[two].copy(), least)
            while (root != (up := root[root])).any():
                root = up
        apart += 1
    pairs = [np.concatenate(x) for x in zip(*found)] or [np.array([], np.int64)] * 2
    return prints[pairs[0]], prints[pairs[1]]


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a > b) that connect all distinct fingerprints within `max_distance` bits.

    An anchor with more than `CROWDED` fingerprints is cut into blocks, and
    each two blocks are compared in a task of their own.
    """
    pair = StructType([StructField("anchor", LongType()), StructField("print", LongType())])
    link = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in anchored(batch.column(0).to_numpy(), max_distance)], pair.names
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            ready = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            yield links_of(keys[:ready], values[:ready])
            keys, values = keys[ready:], values[ready:]
        if len(keys):
            yield links_of(keys, values)

    def links_of(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        one, two = linked(keys, values, max_distance)
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(one, two)), pa.array(np.minimum(one, two))], link.names)

    copies = prints.mapInArrow(copy, pair)
    crowded = copies.groupBy("anchor").count().where(F.col("count") > CROWDED)
    blocks = F.ceil(F.col("count") / CROWDED).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") > 1, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.lit(0))))
    return (
        copies.join(crowded, "anchor", "left")
        .withColumn("blocks", F.coalesce(blocks, F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", other)
        .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "print")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(compare, link)
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Fingerprint every text and group those that a chain of close fingerprints connects.

    Returns the key, fingerprint (a long whose 64 bits are the SimHash) and
    component_id, the smallest key of the group. Fingerprints are close if at
    most `max_distance` bits differ.

    A null or empty text has fingerprint 0 and groups like any other. Rows
    that repeat a key stay, each in the group of its own text; a null key
    never names a group unless the group has no other. Other columns are left
    out, so none can clash. No rows give no rows.
    """
    prints = stored(docs.select(F.col(key).alias("key"), fingerprinted(text, shingle_words).alias("print")), "prints")
    distinct = prints.groupBy("print").agg(F.min("key").alias("least_key"))
    groups = components(close_pairs(distinct.select("print"), max_distance))
    members = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "least_key", F.coalesce("smallest", "print").alias("group")
    )
    named = members.groupBy("group").agg(F.min("least_key").alias("component_id"))
    found = members.join(named, "group").select("print", "component_id")
    return prints.join(found, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """`docs` with one row for each group of near-duplicates, the one with the smallest key.

    All columns stay. A null key comes before any other; of rows that repeat
    both key and text, one stays.
    """
    row = unused(docs, "row")
    docs = docs.withColumn(row, F.struct(F.col(key), F.xxhash64(text)))
    groups = near_duplicates(docs.select(row, text), row, text, **options)
    first = groups.where(F.col(row) == F.col("component_id")).select(F.col("component_id").alias("first")).distinct()
    return docs.join(first, docs[row] == first["first"], "left_semi").dropDuplicates([row]).drop(row)

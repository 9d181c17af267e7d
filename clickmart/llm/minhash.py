"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

MinHash usually needs a permutation for each coordinate of a signature. Here
one permutation scatters the shingles over a ring; a second one, shifted by one
place for each further coordinate, gives all the minima.

Texts that agree on a band of coordinates are candidates. Comparing all pairs
of a band would take the square of its size, so there are two steps. First
every text is held against one leader of each of its bands, which connects most
of a crowd. Only bands with texts that are still apart are then compared in
full, in blocks, each two blocks in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from clickmart.llm.components import components
from clickmart.llm.shingles import mixed, shingle_hashes
from clickmart.llm.texts import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 85
#: Two texts with 85 of 100 shingles in common miss all bands in one of 100,000 cases.
BANDS, BAND_ROWS = 20, 5
BLOCK_TEXTS = 256
PLACES_AT_ONCE = 1 << 14


def minima(places: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """The signature of each text: a row of minima over its shingles' places on the ring.

    `starts` tells where the places of each text begin; no text may be without.
    """
    found = np.empty((coordinates, len(starts)), np.uint32)
    for shift in range(coordinates):
        x = places + np.uint32(shift)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        found[shift] = np.minimum.reduceat(x, starts)
    return found.T


def signatures(hashes: np.ndarray, counts: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures of texts with shingles, worked out for a few at a time, which fit a processor's cache."""
    places, ends = (mixed(hashes) >> np.uint64(32)).astype(np.uint32), np.cumsum(counts)
    found, at = [np.empty((0, coordinates), np.uint32)], 0
    while at < len(counts):
        begin = ends[at] - counts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + PLACES_AT_ONCE, "right")))
        found.append(minima(places[begin : ends[to - 1]], ends[at:to] - counts[at:to] - begin, coordinates))
        at = to
    return np.concatenate(found)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band of coordinates, other for each band."""
    keys = np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(48)
    for row in np.moveaxis(signature.reshape(len(signature), bands, signature.shape[1] // bands), 2, 0):
        keys = mixed(keys + row)
    return keys


def set_names(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each set of shingles, 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(counts)
    return np.where(counts > 0, mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)), np.uint64(0))


SIGNED = StructType([StructField("name", LongType()), StructField("n_shingles", LongType()), StructField("bands", ArrayType(LongType()))])
SET = StructType([StructField("name", LongType()), StructField("shingles", BinaryType())])
LINK = StructType([StructField("a", LongType()), StructField("b", LongType())])


def signed(text: str, shingle_words: int):
    """Name, size and bands of a text's shingle set."""

    @F.arrow_udf(SIGNED)
    def of(texts: pa.Array) -> pa.Array:
        names, sizes, bands = [], [], [np.empty((0, BANDS), np.uint64)]
        for hashes, counts in shingle_hashes(texts, shingle_words):
            names.append(set_names(hashes, counts))
            sizes.append(counts)
            bands.append(band_keys(signatures(hashes, counts[counts > 0], BANDS * BAND_ROWS), BANDS))
        names, sizes = np.concatenate(names or [np.array([], np.uint64)]), np.concatenate(sizes or [np.array([], np.int64)])
        ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands).reshape(-1).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(names.view(np.int64)), pa.array(sizes), lists], SIGNED.names)

    return of(F.col(text))


def shingle_sets(text: str, shingle_words: int):
    """A text's set: its name and the sorted hashes of its shingles."""

    @F.arrow_udf(SET)
    def of(texts: pa.Array) -> pa.Array:
        names, sets = [np.array([], np.uint64)], []
        for hashes, counts in shingle_hashes(texts, shingle_words):
            names.append(set_names(hashes, counts))
            sets += [part.tobytes() for part in np.split(hashes, np.cumsum(counts)[:-1])]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(names).view(np.int64)), pa.array(sets, pa.binary())], SET.names)

    return of(F.col(text))


def alike(common: np.ndarray, one: np.ndarray, two: np.ndarray, min_percent: int) -> np.ndarray:
    """Whether sets of sizes `one` and `two` share enough elements."""
    return 100 * common >= min_percent * (one + two - common)


def are_alike(one: str, two: str, min_percent: int):
    """Whether two sets have `min_percent` of all their shingles in common."""

    @F.arrow_udf(BooleanType())
    def of(ones: pa.Array, twos: pa.Array) -> pa.Array:
        found, last, other = [], None, None
        for a, b in zip(ones, twos):
            a, b = np.frombuffer(a.as_py(), np.uint64), b.as_py()
            if b != last:
                last, other = b, np.frombuffer(b, np.uint64)
            if not alike(min(len(a), len(other)), len(a), len(other), min_percent):
                found.append(False)
                continue
            near = np.searchsorted(other, a)
            common = int(np.count_nonzero(other[np.minimum(near, len(other) - 1)] == a))
            found.append(bool(alike(common, len(a), len(other), min_percent)))
        return pa.array(found, pa.bool_())

    return of(F.col(one), F.col(two))


def block_links(names: np.ndarray, groups: np.ndarray, sets: list[bytes], min_percent: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever is alike among some texts, given the groups already known.

    A text is held against all others at once, unless they are all in its group.
    """
    sizes = np.array([len(x) // 8 for x in sets])
    _, elements = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    starts, groups = np.cumsum(sizes) - sizes, groups.copy()
    ones, twos = [], []
    values, counts = np.unique(groups, return_counts=True)
    for i in np.flatnonzero(groups != values[counts.argmax()]):  # two of the largest group need no comparison
        apart = groups != groups[i]
        if not apart.any():
            continue
        mark = np.zeros(int(elements.max()) + 1, np.int64)
        mark[elements[starts[i] : starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(mark[elements], starts)
        for j in np.flatnonzero(apart & alike(common, sizes, sizes[i], min_percent)):
            if groups[j] != groups[i]:
                ones.append(max(int(names[i]), int(names[j])))
                twos.append(min(int(names[i]), int(names[j])))
                groups[groups == groups[j]] = groups[i]
    return ones, twos


def compare_blocks(min_percent: int):
    """Links within each key of rows (key, name, group, shingles), which arrive sorted by key."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def links() -> pa.RecordBatch:
            names, groups, sets = zip(*rows)
            found = block_links(np.array(names), np.array(groups), list(sets), min_percent)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], LINK.names)

        for batch in batches:
            for new, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if new != key and rows:
                    yield links()
                    rows = []
                key = new
                rows.append(row)
        if rows:
            yield links()

    return compare


def still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of `members` (band, leader, name) whose band has texts that are in two groups and were never compared.

    Bands with the same members count once. Adds the text's group and how many members the band has.
    """
    known = members.join(groups, F.col("name") == F.col("node"), "left").select(
        "band", "leader", "name", F.coalesce("smallest", "name").alias("group")
    )
    follows = F.when(F.col("name") != F.col("leader"), F.col("group"))
    bands = known.groupBy("band").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("name")).alias("who"), F.min(follows).alias("low"), F.max(follows).alias("high")
    )
    open_bands = bands.where("low != high").groupBy("who", "size").agg(F.min("band").alias("band"))
    return known.join(open_bands.select("band", "size"), "band").where("name != leader").select("band", "name", "group", "size")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Group the texts that a chain of near-duplicates connects.

    Two texts are near-duplicates if at least `min_percent` of all their distinct
    shingles are in both. Words are parted by white space, and A-Z counts as a-z.
    Returns the key, n_shingles and component_id, the smallest key of the group.

    A text of fewer words than a shingle is one shingle. A null or empty text has
    none and is linked with nothing. Rows that repeat a key stay, each in the
    group of its own text; a null key names a group only if it has no other.
    Other columns are left out, so none can clash. No rows give no rows.

    Shingles and sets go by 64-bit hashes. Bands find nearly all near-duplicates
    (see `BANDS`); every link is confirmed on the full sets.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    texts = stored(docs.select("key", signed("text", shingle_words).alias("set")).select("key", "set.*"), "signed")
    least = texts.where("n_shingles > 0").groupBy("name").agg(F.min("key").alias("least_key"))

    # A text with a shingle set of its own is in bands of one member, which end here.
    members = texts.select(F.explode("bands").alias("band"), "name").distinct()
    led = members.groupBy("band").agg(F.min("name").alias("leader"), F.max("name").alias("last")).where("leader != last")
    members = stored(members.join(led.select("band", "leader"), "band"), "members")
    pairs = members.where("name != leader").select("name", "leader").distinct()

    wanted = members.select("name").distinct().join(least, "name").select(F.col("least_key").alias("key"), F.col("name").alias("wanted"))
    sets = docs.join(wanted.hint("merge"), "key").select("wanted", shingle_sets("text", shingle_words).alias("set"))
    sets = stored(sets.where("set.name = wanted").select("set.*").dropDuplicates(["name"]), "sets")

    first = pairs.join(sets.hint("merge"), "name").withColumnRenamed("shingles", "one")
    first = first.join(sets.select(F.col("name").alias("leader"), F.col("shingles").alias("two")).hint("merge"), "leader")
    links = first.where(are_alike("one", "two", min_percent)).select(
        F.greatest("name", "leader").alias("a"), F.least("name", "leader").alias("b")
    )
    links = stored(links, "links")

    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("name"), blocks).cast("int")
    apart = still_apart(members, components(links)).select(
        "band", "name", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    apart = apart.select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "name", "group")
    more = (
        apart.join(sets.hint("merge"), "name")
        .select("block", "name", "group", "shingles")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(compare_blocks(min_percent), LINK)
    )
    groups = components(links.unionByName(more))

    named = least.join(groups, F.col("name") == F.col("node"), "left").select("name", "least_key", F.coalesce("smallest", "name").alias("group"))
    ids = named.groupBy("group").agg(F.min("least_key").alias("component_id"))
    found = named.join(ids, "group").select(F.col("name").alias("set_name"), "component_id")
    alone = texts.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    linked = texts.where("n_shingles > 0").join(found, F.col("name") == F.col("set_name")).select("key", "n_shingles", "component_id")
    return linked.unionByName(alone).withColumnRenamed("key", key)

"""Remove passages that stand word for word in an earlier document, by a distributed merge sort of suffixes.

Sorting the suffix of every byte would move many times the text. Every
`MATCH_BYTES` bytes hold an anchor: the sequence whose hash is the least among
them, so equal passages have equal anchors. Only suffixes at anchors that occur
in more than one document are sorted, each with the few bytes around it that
its passages need.

Texts lie in blocks. Each block sorts its suffixes and sends a front-coded run
for every part of the anchors: for each suffix, the length of the prefix that it
shares with the one before, and the rest. A loser tree merges the runs. It
keeps the common prefix of each waiting suffix with the last one put out, and
compares bytes only beyond it. The merged order shows which passages are equal.
Many blocks are merged in levels of `FAN` runs, so runs grow with the input only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from clickmart.llm.texts import as_bytes

MATCH_BYTES = 50
ANCHOR_BYTES = 20
LEFT = MATCH_BYTES - ANCHOR_BYTES
BLOCK_BYTES = 16 << 20
FAN = 256
#: Blocks whose anchors fit in one task as numbers.
BLOCKS_AT_ONCE = 8

MULTIPLIER = 0x9E3779B97F4A7C15
SUFFIX = np.dtype(
    [("right", f"S{MATCH_BYTES}"), ("left", f"S{LEFT}"), ("low", "u1"), ("high", "u1"), ("doc", "<i8"), ("block", "<u4"), ("at", "<u4")]
)


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each `size` neighbours."""
    have = 1
    while 2 * have <= size:
        values, have = pick(values[:-have], values[have:]), 2 * have
    return pick(values[: len(values) - (size - have)], values[size - have :]) if have < size else values


def stretches(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of `size` values, put together from stretches of doubling length."""
    whole, done, have, base = None, 0, 1, MULTIPLIER
    while True:
        if size & have:
            whole = values if whole is None else whole[: len(values) - done] * np.uint64(base) + values[done:]
            done += have
        if done == size:
            return whole
        values = values[:-have] * np.uint64(base) + values[have:]
        have, base = 2 * have, base * base % (1 << 64)


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the anchors of a text start, their hashes, and the least and greatest shift of their passages.

    Each `MATCH_BYTES` bytes belong to one anchor, the first of the least hash in
    them; it starts `shift` bytes after them.
    """
    if len(raw) < MATCH_BYTES:
        return np.array([], np.int64), np.array([], np.uint64), np.array([], np.uint8), np.array([], np.uint8)
    hashes = stretches(np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1), ANCHOR_BYTES)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(MULTIPLIER)
    hashes ^= hashes >> np.uint64(32)
    least = sliding(hashes, LEFT + 1, np.minimum)
    edge = np.zeros(LEFT, np.uint64)
    is_least = sliding(np.concatenate([edge, least, edge]), LEFT + 1, np.maximum) == hashes
    places = np.flatnonzero(is_least)
    values, own = hashes[places], (np.cumsum(is_least) - is_least)[: len(least)]
    wrong = np.flatnonzero(values[own] != least)
    while len(wrong):
        own[wrong] += 1
        wrong = wrong[values[own[wrong]] != least[wrong]]
    begins = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    ends, found = np.append(begins[1:], len(own)), places[own[begins]]
    # Least values lie close together; the product spreads them again.
    return found, values[own[begins]] * np.uint64(MULTIPLIER), (found - ends + 1).astype(np.uint8), (found - begins).astype(np.uint8)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A number below `parts` for each hash; with more parts, each part is split."""
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def suffixes(
    raw: bytes, found: np.ndarray, low: np.ndarray, high: np.ndarray, doc: int = 0, block: int = 0, offset: int = 0
) -> np.ndarray:
    """The suffixes at some anchors and what stands to their left, as far as the passages with these shifts reach."""
    padded = np.frombuffer(b"\0" * LEFT + raw + b"\0" * MATCH_BYTES, np.uint8)
    around = np.lib.stride_tricks.sliding_window_view(padded, LEFT + MATCH_BYTES)[found]
    place = np.arange(-LEFT, MATCH_BYTES)
    around = around * ((place >= -high.astype(int)[:, None]) & (place < MATCH_BYTES - low.astype(int)[:, None]))
    rows = np.empty(len(found), SUFFIX)
    rows["left"] = np.ascontiguousarray(around[:, :LEFT]).view(f"S{LEFT}")[:, 0]
    rows["right"] = np.ascontiguousarray(around[:, LEFT:]).view(f"S{MATCH_BYTES}")[:, 0]
    rows["low"], rows["high"], rows["doc"], rows["block"], rows["at"] = low, high, doc, block, found + offset
    return rows


def shifts(rows: np.ndarray) -> np.ndarray:
    """A bit for each shift of a passage that belongs to the anchor."""
    return (np.uint32(2) << rows["high"].astype(np.uint32)) - (np.uint32(1) << rows["low"].astype(np.uint32))


def bytes_of(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(np.uint8).reshape(len(strings), -1)


def common_prefixes(rights: np.ndarray) -> np.ndarray:
    """How many bytes each of some sorted suffixes shares with the one before."""
    table = bytes_of(rights)
    differ = table[1:] != table[:-1]
    lengths = np.where(differ.any(axis=1), differ.argmax(axis=1), MATCH_BYTES)
    return np.concatenate([[0], lengths]).astype(np.uint8)[: len(rights)]


def front_coded(rows: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """A sorted run as shared lengths, the rest of each suffix, and what belongs to it."""
    shared = common_prefixes(rows["right"])
    rest = bytes_of(rows["right"])[np.arange(MATCH_BYTES) >= shared[:, None]]
    return shared.tobytes(), rest.tobytes(), b"".join(rows[name].tobytes() for name in SUFFIX.names[1:])


def rows_of(rights: list[bytes], packed: bytes) -> np.ndarray:
    """The suffixes of a run with what belongs to them: all their left bytes, then all lowest shifts, and so on."""
    rows, at = np.empty(len(rights), SUFFIX), 0
    rows["right"] = np.frombuffer(b"".join(rights), SUFFIX["right"])
    for name in SUFFIX.names[1:]:
        rows[name] = np.frombuffer(packed, SUFFIX[name], len(rows), at)
        at += len(rows) * SUFFIX[name].itemsize
    return rows


def decoded(shared: bytes, rest: bytes) -> list[bytes]:
    """The suffixes of a front-coded run."""
    found, last, at = [], b"", 0
    for length in shared:
        end = at + MATCH_BYTES - length
        last = last[:length] + rest[at:end]
        found.append(last)
        at = end
    return found


def merged(runs: list[list[bytes]], shared: list[bytes]) -> tuple[list[tuple[int, int]], list[int]]:
    """The order of all suffixes as (run, place), and what each shares with the one before, by a loser tree.

    Every waiting head knows its common prefix with the last suffix put out.
    The head with the longer one comes first; only heads with equal ones are
    compared, from there on.
    """
    k = 1 << max(0, (len(runs) - 1).bit_length())
    heads = [(run[0] if run else None) for run in runs] + [None] * (k - len(runs))
    places, common = [0] * k, [0] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's common prefix is then that with the winner."""
        one, two = heads[a], heads[b]
        if two is None or one is None:
            return (a, b) if two is None else (b, a)
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        n = common[a]
        if one[n:] == two[n:]:
            common[b] = MATCH_BYTES
            return a, b
        while one[n] == two[n]:
            n += 1
        winner, loser = (a, b) if one[n] < two[n] else (b, a)
        common[loser] = n
        return winner, loser

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k > 1 else 0
    order, lengths = [], []
    while heads[best] is not None:
        order.append((best, places[best]))
        lengths.append(common[best])
        places[best] = place = places[best] + 1
        if place < len(runs[best]):
            heads[best], common[best] = runs[best][place], shared[best][place]
        else:
            heads[best] = None
        node = (best + k) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1
    return order, lengths


def longer(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of stretches that take in one more byte each."""
    mixed = (hashes + values + np.uint64(1)) * np.uint64(MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(31))


def grouped(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together by document, where each group starts, and its least document."""
    order = np.lexsort((docs, keys))
    starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    return order, starts, np.repeat(docs[order][starts], np.diff(np.append(starts, len(order))))


def anchor_parts(rows: np.ndarray, parts: int) -> np.ndarray:
    """The part of each suffix, the same for all that start with the same anchor."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in bytes_of(rows["right"])[:, :ANCHOR_BYTES].T:
        hashes = longer(hashes, column)
    return part_of(hashes, parts)


def alike(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merged suffixes with equal surroundings, as `grouped`."""
    lefts, left = bytes_of(rows["left"]), np.zeros(len(rows), np.uint64)
    for shift in range(1, LEFT + 1):
        left = longer(left, lefts[:, LEFT - shift])
    right = np.cumsum(lengths < MATCH_BYTES).astype(np.uint64)
    return grouped(longer(right * np.uint64(MULTIPLIER) ^ left, shifts(rows)), rows["doc"])


def in_earlier(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each of the merged suffixes, the shifts at which its passage also stands in a smaller document.

    Of suffixes with equal surroundings, all but those of the least document
    are settled at once; one of those then stands for the others.
    """
    found, fits = np.zeros(len(rows), np.uint32), shifts(rows)
    order, starts, least = alike(rows, lengths)
    later = rows["doc"][order] > least
    found[order[later]] = fits[order[later]]

    stand = order[starts]
    lefts, left = bytes_of(rows["left"])[stand], np.zeros(len(stand), np.uint64)
    for shift in range(LEFT + 1):
        if shift:
            left = longer(left, lefts[:, LEFT - shift])
        fit = fits[stand] >> np.uint32(shift) & np.uint32(1) > 0
        usable = stand[fit]
        if len(usable):
            same_right = np.cumsum(lengths < MATCH_BYTES - shift).astype(np.uint64) * np.uint64(MULTIPLIER)
            keys = same_right[usable] ^ left[fit]
            near = np.argsort(keys)
            keys, usable = keys[near], usable[near]
            begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            docs = rows["doc"][usable]
            smallest = np.repeat(np.minimum.reduceat(docs, begins), np.diff(np.append(begins, len(docs))))
            found[usable[docs > smallest]] |= np.uint32(1 << shift)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    found[order[~later]] = found[stand[group[~later]]]
    return found


def texts_of(block: pa.Table) -> Iterator[tuple[int, int, bytes, int]]:
    """(row, document, text, offset in the block), in an order that does not depend on how the rows arrived."""
    docs = [-(1 << 63) if doc is None else doc for doc in block["key"].to_pylist()]
    raws = [raw for chunk in block["text"].chunks for raw in as_bytes(chunk)]
    offset = 0
    for row in sorted(range(len(docs)), key=lambda i: (docs[i], raws[i])):
        yield row, docs[row], raws[row], offset
        offset += len(raws[row])


def cut(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """(part, where it lies) for sorted part numbers."""
    starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[: len(parts)])
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(parts)]):
        yield int(parts[start]), slice(start, end)


LISTED = StructType([StructField("part", LongType()), StructField("block", LongType()), StructField("codes", BinaryType())])
SHARED = StructType([StructField("part", LongType()), StructField("block", LongType()), StructField("shared", BinaryType())])
#: A sorted run of suffixes from the blocks `source`; or, as part -1 - block, passages of a block that are settled already.
RUN = StructType([StructField(x, LongType()) for x in ("part", "source")] + [StructField(x, BinaryType()) for x in ("shared", "rest", "owners")])
HIT = StructType([StructField(x, LongType()) for x in ("block", "at", "shifts")])
RESULT = StructType([StructField(x, LongType()) for x in ("key", "n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())])
SETTLED = np.dtype([("at", "<u4"), ("shifts", "<u4")])


def table(schema: StructType, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=to_arrow_schema(schema))


def runs_of(rows: np.ndarray, source: int, parts: int) -> list[tuple]:
    """Sorted suffixes as one front-coded run for each part."""
    part = anchor_parts(rows, parts)
    order = np.argsort(part, kind="stable")
    return [(number, source, *front_coded(rows[order[where]])) for number, where in cut(part[order])]


def settled(rows: np.ndarray) -> list[tuple]:
    """Suffixes whose passages all stand in an earlier document, as a row for each block."""
    rows = rows[np.argsort(rows["block"], kind="stable")]
    packed = np.empty(len(rows), SETTLED)
    packed["at"], packed["shifts"] = rows["at"], shifts(rows)
    return [(-1 - block, 0, None, None, packed[where].tobytes()) for block, where in cut(rows["block"])]


def coded_anchors(block: pa.Table, parts: int) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """The block's texts with a code for each anchor, all distinct codes, and which of these two documents have."""
    texts, each = [], [np.array([], np.uint64)]
    for _, doc, raw, offset in texts_of(block):
        at, hashes, low, high = anchors(raw)
        codes = part_of(hashes, parts) << np.uint64(31) | hashes & np.uint64((1 << 31) - 1)
        texts.append((doc, raw, offset, codes, at, low, high))
        each.append(np.unique(codes))
    values, counts = np.unique(np.concatenate(each), return_counts=True)
    return texts, values, counts > 1


def find_shared(rows: pa.Table) -> pa.Table:
    """A bit for each code that a block has in this part: whether any two documents have it."""
    parts = [np.frombuffer(x, np.uint32) for x in rows["codes"].to_pylist()]
    codes = np.concatenate(parts)
    _, index, counts = np.unique(codes >> np.uint32(1), return_inverse=True, return_counts=True)
    twice = (counts > 1)[index] | (codes & np.uint32(1) > 0)
    bits = [np.packbits(x).tobytes() for x in np.split(twice, np.cumsum([len(part) for part in parts])[:-1])]
    return pa.table({"part": rows["part"], "block": rows["block"], "shared": pa.array(bits, pa.binary())})


def merge_runs(lines: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all runs in order, and how many bytes each shares with the one before."""
    shared = lines["shared"].to_pylist()
    runs = [decoded(lengths, rest) for lengths, rest in zip(shared, lines["rest"].to_pylist())]
    order, lengths = merged(runs, shared)
    rows = np.concatenate([rows_of(run, owners) for run, owners in zip(runs, lines["owners"].to_pylist())])
    run_of, place = np.array(order, np.int64).T
    return rows[np.cumsum([0, *map(len, runs)])[run_of] + place], np.array(lengths)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text without the passages that an earlier document has.

    A byte goes if it lies in `MATCH_BYTES` bytes that also stand in a document
    with a smaller key. Returns the key (a whole number), n_bytes, n_removed,
    n_spans (removed stretches) and kept (the other bytes, joined).

    A null or empty text has nothing to remove. A null key counts as smaller
    than any other; rows with the same key never take from each other. Other
    columns are left out, so none can clash.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    docs = docs.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)))
    code_parts = max(FAN, blocks // BLOCKS_AT_ONCE)

    def list_anchors(block: pa.Table) -> pa.Table:
        """The codes of the block's anchors by part; the last bit tells that two of its documents have one."""
        _, codes, twice = coded_anchors(block, code_parts)
        own, short = block["block"][0].as_py(), (codes << np.uint64(1) | twice).astype(np.uint32)
        return table(LISTED, [(part, own, short[where].tobytes()) for part, where in cut(codes >> np.uint64(31))])

    def sort_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        """Runs of the block's suffixes; of equal ones, only those of the first document travel."""
        texts, codes, _ = coded_anchors(block, code_parts)
        if not len(codes):
            return table(RUN, [])
        own, bits = block["block"][0].as_py(), dict(zip(replies["part"].to_pylist(), replies["shared"].to_pylist()))
        shared = [
            np.unpackbits(np.frombuffer(bits[part], np.uint8), count=where.stop - where.start) for part, where in cut(codes >> np.uint64(31))
        ]
        shared, found = np.concatenate(shared) > 0, [np.array([], SUFFIX)]
        for doc, raw, offset, own_codes, *places in texts:
            wanted = shared[np.searchsorted(codes, own_codes)]
            if wanted.any():
                found.append(suffixes(raw, *(x[wanted] for x in places), doc, own, offset))
        rows = np.concatenate(found)
        if not len(rows):
            return table(RUN, [])
        rows = rows[np.lexsort((rows["doc"], rows["high"], rows["low"], rows["left"], rows["right"]))]
        around = rows[["right", "left", "low", "high"]]
        starts = np.flatnonzero(np.concatenate([[True], around[1:] != around[:-1]]))
        later = rows["doc"] > np.repeat(rows["doc"][starts], np.diff(np.append(starts, len(rows))))
        return table(RUN, settled(rows[later]) + runs_of(rows[~later], own // FAN, FAN))

    def merge_level(parts: int):
        def merge(lines: pa.Table) -> pa.Table:
            """Merge runs to one, cut into `parts`; of equal suffixes, only those of the first document go on."""
            if lines["part"][0].as_py() < 0:
                return lines
            rows, lengths = merge_runs(lines)
            order, _, least = alike(rows, lengths)
            later = np.empty(len(rows), bool)
            later[order] = rows["doc"][order] > least
            return table(RUN, settled(rows[later]) + runs_of(rows[~later], lines["source"][0].as_py() // FAN, parts))

        return merge

    def find_hits(lines: pa.Table) -> pa.Table:
        """The shifts at which passages of each block stand in an earlier document."""
        if (part := lines["part"][0].as_py()) < 0:
            found = np.concatenate([np.frombuffer(x, SETTLED) for x in lines["owners"].to_pylist()])
            columns = np.full(len(found), -1 - part), found["at"], found["shifts"]
        else:
            rows, lengths = merge_runs(lines)
            found = in_earlier(rows, lengths)
            columns = rows["block"][found > 0], rows["at"][found > 0], found[found > 0]
        return pa.table([pa.array(x.astype(np.int64)) for x in columns], HIT.names)

    def remove(block: pa.Table, hits: pa.Table) -> pa.Table:
        total = sum(len(raw) for chunk in block["text"].chunks for raw in as_bytes(chunk))
        starts = np.zeros(total + MATCH_BYTES, np.int32)  # shifted by MATCH_BYTES
        at, found = hits["at"].to_numpy(), hits["shifts"].to_numpy()
        for shift in range(LEFT + 1):
            starts[at[found >> shift & 1 > 0] - shift + MATCH_BYTES] = 1
        np.cumsum(starts, out=starts)
        gone, rows = starts[MATCH_BYTES:] > starts[:total], [None] * block.num_rows
        keys = block["key"].to_pylist()
        for row, _, raw, offset in texts_of(block):
            lost = gone[offset : offset + len(raw)]
            spans = int(np.count_nonzero(lost[1:] & ~lost[:-1])) + int(lost[:1].any())
            kept = np.frombuffer(raw, np.uint8)[~lost].tobytes()
            rows[row] = (keys[row], len(raw), int(lost.sum()), spans, kept)
        return table(RESULT, rows)

    by_block = docs.groupBy("block")
    shared = by_block.applyInArrow(list_anchors, LISTED).groupBy("part").applyInArrow(find_shared, SHARED)
    runs, parts = by_block.cogroup(shared.groupBy("block")).applyInArrow(sort_block, RUN), FAN
    while parts < blocks:
        parts *= FAN
        runs = runs.groupBy("part", "source").applyInArrow(merge_level(parts), RUN)
    hits = runs.groupBy("part").applyInArrow(find_hits, HIT)
    return by_block.cogroup(hits.groupBy("block")).applyInArrow(remove, RESULT).withColumnRenamed("key", key)

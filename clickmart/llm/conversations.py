"""A prefix trie of conversations: which openings they share, and what a cache of openings would save.

Conversations are sorted by their turns, so all that start alike lie side by
side. Next to the rows stands how many first turns each shares with the row
before. A prefix of a row then reaches left and right as far as these numbers
are not smaller than its length; a sparse table gives their minimum over any
range, so each prefix finds both ends by a binary search of its own.

The sorted rows are worked on in blocks. Everything told of a node is a sum or
a minimum over its rows, so a node that reaches over a border of blocks is put
together from its parts. Only the first and last rows of a block lie in such
nodes, so few rows travel, however many conversations share an opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from clickmart.llm.shingles import JOIN, mixed, powers
from clickmart.llm.texts import stored

NO_ENDS = hashlib.sha256(b"").hexdigest()
IDS_PER_PIECE = 500
#: Copies of the few nodes that cross borders, so that the many children of one of them meet it in several tasks.
SALTS = 32

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
#: A row is a whole node, a part of the node `node`, or the first or last row of a task (`turns`).
#: `parent` names a parent that is in parts. `ends` is a digest, in a part some ids.
PART = StructType(
    [StructField(name, LongType()) for name in ("node", "parent", "depth", "conv_id", "parent_conv_id", *SUMS)]
    + [StructField("ends", StringType()), StructField("is_last", BooleanType())]
    + [StructField(name, ArrayType(LongType())) for name in ("marks", "sizes")]
)
ARROW_PART = to_arrow_schema(PART)
DIGEST = StructType([StructField("node", LongType()), StructField("digest", StringType())])


def turn_lists(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: conv_id, marks (a hash of each turn's role and text) and sizes (code points of each text).

    Turns are in order of `turn`, null first; those with the same number in order
    of role and mark. A null role or text is empty. Rows without a conversation
    are left out.
    """
    role, text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    one = F.struct(
        F.col(turn).alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("mark"), F.length(text).cast("long").alias("size")
    )
    found = turns.where(F.col(conversation).isNotNull()).select(F.col(conversation).alias("conv_id"), one.alias("one"))
    found = found.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return found.select("conv_id", F.col("all.mark").alias("marks"), F.col("all.size").alias("sizes"))


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Minima over every range whose length is a power of two: row k, place i holds that of values[i : i + 2**k]."""
    levels, width = [values], 1
    while 2 * width <= len(values):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
        width *= 2
    return levels


def range_minimum(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value of each range, ends included, as that of two ranges that cover it."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    found = np.empty(len(first), np.int64)
    for k, minima in enumerate(table):
        here = np.flatnonzero(level == k)
        found[here] = np.minimum(minima[first[here]], minima[last[here] - (1 << k) + 1])
    return found


def extents(table: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first `depths` turns with each of `rows`; `table` is over `shared_turns`."""
    left, right, end = rows.copy(), rows.copy(), len(table[0])
    for k in reversed(range(len(table))):
        width, minima = 1 << k, table[k]
        further = (left >= width) & (minima[np.maximum(left - width + 1, 0)] >= depths)
        left = np.where(further, left - width, left)
        further = (right + width < end) & (minima[np.minimum(right + 1, len(minima) - 1)] >= depths)
        right = np.where(further, right + width, right)
    return left, right


def shared_turns(marks: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(marks)) - starts[row]
    before = np.where(place < lengths[row - 1], starts[row - 1] + place, -1)
    unlike, first = np.unique(row[(before < 0) | (marks[before] != marks)], return_index=True)
    shared = lengths.copy()
    shared[unlike] = place[(before < 0) | (marks[before] != marks)][first]
    shared[0] = 0
    return shared


def prefix_names(marks: np.ndarray) -> np.ndarray:
    """A hash of each prefix, the empty one first."""
    sums = np.zeros(len(marks) + 1, np.uint64)
    np.cumsum(marks.astype(np.uint64) * powers(JOIN, len(marks) + 1)[1:], out=sums[1:])
    return mixed(sums + np.arange(len(sums), dtype=np.uint64)).view(np.int64)


def record_batch(length: int, **columns) -> pa.RecordBatch:
    """Rows of `PART`; columns not given are null."""
    return pa.RecordBatch.from_arrays(
        [columns[f.name] if f.name in columns else pa.nulls(length, f.type) for f in ARROW_PART], schema=ARROW_PART
    )


def block_nodes(ids: np.ndarray, marks: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The nodes of one block of sorted conversations, as if there were no other rows."""
    n = len(ids)
    starts = np.cumsum(lengths) - lengths
    shared = shared_turns(marks, starts, lengths)
    table, least_ids = sparse_table(shared), sparse_table(ids)
    follows = np.append(shared[1:], 0)

    # A node needs a search if conversations end or part in it. Any other has the same rows as the next such node below.
    rows = np.concatenate([np.arange(n), np.arange(n)])
    depths = np.concatenate([lengths, shared])
    left, right = extents(table, rows, depths)
    _, which, node_of = np.unique(left * (depths.max() + 1) + depths, return_index=True, return_inverse=True)
    left, right, depth = left[which], right[which], depths[which]
    parts_here = node_of[n + 1 :][lengths[1:] > shared[1:]]
    children = np.bincount(parts_here, minlength=len(which)) + (lengths[left] > depth)
    above = np.where(depth > 0, np.maximum(shared[left], follows[right]), -1)

    full = np.repeat(np.arange(len(which)), depth - above)
    ends_at = np.cumsum(depth - above)
    upwards = ends_at[full] - 1 - np.arange(len(full))
    left, right, depths = left[full], right[full], depth[full] - upwards
    children = np.where(upwards == 0, children[full], 1)

    until = np.concatenate([[0], np.cumsum(sizes)])
    total = until[starts + lengths] - until[starts]
    fresh = total - (until[starts + shared] - until[starts])
    is_leaf = np.append(shared[1:] < lengths[:-1], True)
    totals, freshes, leaves = (np.concatenate([[0], np.cumsum(x)]) for x in (total, fresh, is_leaf))
    convs = right - left + 1
    history = until[starts[left] + np.maximum(depths - 1, 0)] - until[starts[left]]
    in_rows = totals[right + 1] - totals[left] - convs * history
    in_nodes = freshes[right + 1] - freshes[left + 1] + total[left] - history
    least = range_minimum(least_ids, left, right)

    # Only prefixes of the first and last row can go on in another block.
    first_names, last_names = (prefix_names(marks[starts[i] : starts[i] + lengths[i]]) for i in (0, n - 1))

    def names(at_left: np.ndarray, depths: np.ndarray) -> np.ndarray:
        near = [x[np.clip(depths, 0, len(x) - 1)] for x in (first_names, last_names)]
        return np.where(at_left == 0, *near)

    is_part = (left == 0) | (right == n - 1)
    parent_left, parent_right = extents(table, left, np.maximum(depths - 1, 0))
    parent_known = (parent_left > 0) & (parent_right < n - 1)

    runs_end = np.append(np.flatnonzero((shared[1:] < lengths[1:]) | (lengths[1:] > lengths[:-1])), n - 1)
    with_ends = np.flatnonzero((upwards == 0) & (lengths[left] == depths))
    last_end = runs_end[np.searchsorted(runs_end, left[with_ends])]
    words, digests, pieces = ids.astype(str).tolist(), np.full(len(full), NO_ENDS, object), []
    for node, begin, end in zip(with_ends.tolist(), left[with_ends].tolist(), last_end.tolist()):
        if is_part[node]:
            pieces += [(node, at, ",".join(words[at : min(at + IDS_PER_PIECE, end + 1)])) for at in range(begin, end + 1, IDS_PER_PIECE)]
        else:
            digests[node] = hashlib.sha256(",".join(words[begin : end + 1]).encode()).hexdigest()

    name = names(left, depths)
    yield record_batch(
        len(full),
        node=pa.array(name, mask=~is_part),
        parent=pa.array(names(parent_left, depths - 1), mask=parent_known | (depths == 0)),
        depth=pa.array(depths),
        conv_id=pa.array(least),
        parent_conv_id=pa.array(range_minimum(least_ids, parent_left, parent_right), mask=~parent_known),
        n_convs=pa.array(convs),
        n_children=pa.array(children),
        n_leaves=pa.array(leaves[right + 1] - leaves[left]),
        saved_tokens=pa.array(in_rows - in_nodes),
        ends=pa.array(digests, pa.string(), mask=is_part),
    )
    if pieces:
        node, at, text = zip(*pieces)
        node = np.array(node)
        yield record_batch(
            len(node), node=pa.array(name[node]), depth=pa.array(depths[node]), conv_id=pa.array(ids[list(at)]), ends=pa.array(text)
        )


def border(before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """What the parts of nodes on both sides of a border count twice, given the (marks, sizes) of the rows next to it."""
    (one, sizes), (two, _) = before, after
    both = min(len(one), len(two))
    shared = int(np.append(one[:both] == two[:both], False).argmin())
    depths, names = np.arange(shared + 1), prefix_names(one[:shared])
    until = np.concatenate([[0], np.cumsum(sizes[:shared])])
    return record_batch(
        shared + 1,
        node=pa.array(names),
        parent=pa.array(names[depths - 1], mask=depths == 0),
        depth=pa.array(depths),
        n_children=pa.array(np.where(depths < shared, -1, 0)),
        n_leaves=pa.array(np.full(shared + 1, -1 if shared == len(one) else 0)),
        saved_tokens=pa.array(until[shared] - until[np.maximum(depths - 1, 0)]),
    )


def row_at(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array(batch.column(name)[i].as_py(), np.int64) for name in ("marks", "sizes"))


def task_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes and parts of nodes from sorted rows (conv_id, marks, sizes); each batch is a block."""
    before = None

    def edge(batch: pa.RecordBatch, i: int, is_last: bool) -> pa.RecordBatch:
        row = batch.slice(i, 1)
        lists = {x: pa.array(row.column(x).to_pylist(), pa.list_(pa.int64())) for x in ("marks", "sizes")}
        return record_batch(1, conv_id=row.column("conv_id"), is_last=pa.array([is_last]), **lists)

    for batch in batches:
        if not batch.num_rows:
            continue
        yield edge(batch, 0, False) if before is None else border(row_at(before, -1), row_at(batch, 0))
        marks, sizes = (batch.column(x).flatten().to_numpy() for x in ("marks", "sizes"))
        lengths = batch.column("marks").value_lengths().to_numpy().astype(np.int64)
        yield from block_nodes(batch.column("conv_id").to_numpy(), marks, sizes, lengths)
        before = batch.slice(batch.num_rows - 1)
    if before is not None:
        yield edge(before, 0, True)


def task_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Borders between tasks, from the sorted first and last row of each."""
    before = None
    for batch in batches:
        for i in range(batch.num_rows):
            row, is_last = row_at(batch, i), batch.column("is_last")[i].as_py()
            if before is not None and not is_last:
                yield border(before, row)
            before = row


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node of rows (node, conv_id, ends), which arrive sorted; no node's ids are held at once."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], DIGEST.names)

    for batch in batches:
        for new, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if new == node:
                digest.update(b",")
            else:
                if digest:
                    yield done()
                node, digest = new, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield done()


def with_parents(nodes: DataFrame, merged: DataFrame, salt: Column) -> DataFrame:
    """Look up the parents that lay in parts; there are few of them, but one may have very many children."""
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    parents = parents.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = nodes.withColumn("salt", F.pmod(salt, F.lit(SALTS)).cast("int")).join(parents, ["parent", "salt"], "left")
    return found.withColumn("parent_conv_id", F.col("found"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of `conversations`, which has the columns of `turn_lists`, a row for each conversation.

    A node is a sequence of first turns that some conversation has; the root is
    the empty one. Returns for each:

    - conv_id: the smallest conversation that starts so, and depth, the number of turns; together they name the node
    - parent_conv_id: conv_id of the node one turn shorter, null for the root
    - n_convs: conversations that start so, n_children, and n_leaves, nodes without children at or below this one
    - saved_tokens: code points that a cache of this node and all below it spares, if each turn is read once
    - ends_sha256: digest of the conversations that end here, their ids ascending and joined by commas

    A conversation without turns ends at the root. No conversations give no rows.
    Turns are compared by 64-bit hashes. A conversation's hashes have to fit in a
    task's memory; any number of conversations may share an opening or be equal.
    A node's digest is worked out in one pass over its ids, which no single task holds at once.
    """
    # Equal conversations are parted by their ids, so no range gets too many.
    rows = conversations.select("conv_id", "marks", "sizes")
    rows = rows.repartitionByRange("marks", "conv_id").sortWithinPartitions("marks", "conv_id")
    parts = stored(rows.mapInArrow(task_nodes, PART), "trie")

    edges = parts.where("marks is not null").repartition(1).sortWithinPartitions("marks", "conv_id", "is_last")
    open_parts = parts.where("node is not null").unionByName(edges.mapInArrow(task_borders, PART))
    merged = open_parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS]
    )
    ids = parts.where("node is not null and ends is not null").select("node", "conv_id", "ends")
    ids = ids.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digests, DIGEST)
    merged = merged.join(ids, "node", "left").withColumn("ends", F.coalesce("digest", F.lit(NO_ENDS)))
    merged = stored(merged.drop("digest"), "trie-borders")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.col("ends").alias("ends_sha256")]
    whole = parts.where("node is null and marks is null")
    orphans = whole.where("parent is not null").select("parent", "depth", "conv_id", *SUMS, "ends").unionByName(merged.drop("node"))
    return whole.where("parent is null").select(*columns).unionByName(with_parents(orphans, merged, F.col("conv_id")).select(*columns))

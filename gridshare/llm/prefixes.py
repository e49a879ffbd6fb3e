"""The tree of shared beginnings of conversations.

Conversations that start with the same turns could share that part's processing.
Every beginning is a node: the distinct conversations are sorted by their turns,
so the members of a node lie side by side.  How many turns each conversation
shares with the one before it (its LCP) then says where a node ends: a sparse
table over the LCPs answers range minima, and each beginning finds its first and
last member by binary search, independently of all others.

The sorted conversations are cut into blocks of equal size.  A node that reaches
over a block's edge is counted in each block and added up by its content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.llm.common import stored
from gridshare.operators.sequence import number_rows

BLOCK = 8192         # distinct conversations per block, 2 at least
ID_BITS = 12         # ids of equal conversations are joined in groups of 2 ** ID_BITS
WIDTH = 16           # bytes of a turn's digest
NO_IDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")
NO_NODES = pa.table({
    "shared": pa.array([], pa.binary()), "parent_shared": pa.array([], pa.binary()),
    **{c.split()[0]: pa.array([], pa.string() if c.endswith("string") else pa.int64())
       for c in NODE.split(", ")}})


def threads(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as digest and size.

    A missing turn number comes first, and turns with one number are ordered by
    role, then by digest.  A NULL role or text counts as empty; repeated rows are
    repeated turns.  Rows without a conv_id belong to no conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    framed = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", role.alias("role"), F.md5(framed.cast("binary")).alias("key"),
                    F.octet_length(text).cast("long").alias("size"))
    return (conversations.filter(F.col("conv_id").isNotNull())
            .select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["size"]))
                    .alias("turns")))


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation; its id groups arrive one after the other."""
    current, rows = None, []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 5
        rows.clear()
        return pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.list_(pa.int64()), pa.int64(),
                                                      pa.int64(), pa.string()))],
            names=["path", "sizes", "n_convs", "conv_id", "ends"])

    for batch in batches:
        for group in batch.to_pylist():
            if current is None or group["path"] != current["path"]:
                if current is not None:
                    rows.append((*[current[c] for c in ("path", "sizes", "n_convs", "conv_id")],
                                 digest.hexdigest()))
                current, digest = group, hashlib.sha256(group["ids"].encode())
            else:
                current["n_convs"] += group["n_convs"]
                digest.update(b"," + group["ids"].encode())
        if rows:
            yield flush()
    if current is not None:
        rows.append((*[current[c] for c in ("path", "sizes", "n_convs", "conv_id")],
                     digest.hexdigest()))
        yield flush()


def distinct_threads(turns: DataFrame) -> DataFrame:
    """(path, sizes, n_convs, conv_id, ends): equal conversations as one row.

    ``path`` joins the turns' digests, ``conv_id`` is the smallest id and ``ends``
    the digest of all ids.  Many equal conversations are first joined in groups of
    nearby ids, so no task ever holds all their ids at once."""
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), ""))
    groups = (turns.select("conv_id", path.alias("path"),
                           F.transform("turns", lambda t: t["size"]).alias("sizes"))
              .groupBy("path", "sizes", F.shiftright("conv_id", ID_BITS).alias("near"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids")))
    return (groups.select("path", "sizes", "near", F.size("ids").cast("long").alias("n_convs"),
                          F.col("ids")[0].alias("conv_id"), F.array_join("ids", ",").alias("ids"))
            .repartition("path").sortWithinPartitions("path", "near")
            .mapInArrow(_joined_digests, "path binary, sizes array<long>, n_convs long, "
                                         "conv_id long, ends string"))


class RangeMinimum:
    """Minima of ``values`` over any range, from minima over powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels, step = [values], 1
        while 2 * step <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def extents(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row around ``row`` that share ``depth`` turns with it,
        where ``values`` holds what each row shares with the one before."""
        left, right, n = row.copy(), row.copy(), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            step, table = 1 << k, self.levels[k]
            start = left - step + 1
            ok = start >= 0
            ok[ok] = table[start[ok]] >= depth[ok]
            left[ok] -= step
            ok = right + step < n
            ok[ok] = table[right[ok] + 1] >= depth[ok]
            right[ok] += step
        return left, right


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """How many turns each path has in common with the one before; -1 for the first."""
    lengths = np.array([len(p) // WIDTH for p in paths], np.int64)
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(paths)), lengths)
    place = np.arange(len(turns)) - starts[row]
    both = (row > 0) & (place < lengths[row - 1])
    same = np.zeros(len(turns), bool)
    same[both] = (turns[starts[row[both] - 1] + place[both]] == turns[both]).all(axis=1)
    shared = lengths.copy()
    np.minimum.at(shared, row, np.where(same, lengths[row], place))
    shared[:1] = -1
    return shared


def _edge_keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of the beginnings of ``path`` with 0 to ``depth`` turns."""
    state, keys = hashlib.md5(), []
    for d in range(depth + 1):
        if d:
            state.update(path[(d - 1) * WIDTH:d * WIDTH])
        keys.append(state.copy().digest())
    return keys


def block_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one block of sorted distinct conversations.

    The block's neighbours on both sides come along with ``own`` false.  Nodes
    over an edge carry a ``shared`` key of their content and count this block only."""
    rows = rows.sort_by("position")
    own = np.array(rows["own"].to_pylist(), bool)
    paths = rows["path"].to_pylist()
    shared = shared_turns(paths)
    first, n = int(np.argmax(own)), int(own.sum())
    if not n:  # the last conversation ended its block
        return NO_NODES
    after = int(shared[first + n]) if first + n < len(own) else -1
    rows, paths, shared = rows.slice(first, n), paths[first:first + n], shared[first:first + n]
    before = int(shared[0])
    lengths = np.array([len(p) // WIDTH for p in paths], np.int64)

    # Beginnings that no earlier row of the block has: one node each.
    known = np.concatenate(([-1], shared[1:]))
    fresh = lengths - known
    offset = np.cumsum(fresh) - fresh
    row = np.repeat(np.arange(n), fresh)
    depth = np.arange(len(row)) - offset[row] + known[row] + 1
    table = RangeMinimum(known)
    left, right = table.extents(row, depth)
    carried = (row == 0) & (depth <= before)

    # Where a row leaves the one before it, its new node hangs on a shared one.
    branch = np.arange(1, n)
    branch_left, _ = table.extents(branch, known[1:])
    branch_parent = offset[branch_left] + known[1:] - known[branch_left] - 1
    parent = np.arange(len(row)) - 1
    parent[offset[1:]] = branch_parent
    children = ((depth < lengths[row]) & ~(carried & (depth < before))).astype(np.int64)
    np.add.at(children, branch_parent, 1)

    def summed(values: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(values)))

    n_convs = summed(rows["n_convs"].to_numpy())
    members = n_convs[right + 1] - n_convs[left]
    leaves = summed(np.concatenate((shared[1:], [after])) < lengths)
    sizes = summed(rows["sizes"].combine_chunks().flatten().to_numpy() if lengths.sum()
                   else np.empty(0, np.int64))
    start = np.cumsum(lengths) - lengths
    total = sizes[start + lengths] - sizes[start]
    above = sizes[start[row] + np.maximum(depth - 1, 0)] - sizes[start[row]]
    # Bytes if every member kept its own copy, less those of one copy per node.
    copies = summed(rows["n_convs"].to_numpy() * total)
    once = total - (sizes[start + np.maximum(shared, 0)] - sizes[start])
    single = summed(once)
    saved = (copies[right + 1] - copies[left] - members * above
             - (single[right + 1] - single[left + 1])
             - np.where(carried, once[0], total[row] - above))

    keys = np.full(len(row), None, object)
    for at, reach, path in ((0, before, paths[0]), (n - 1, after, paths[-1])):
        edge = _edge_keys(path, reach) if reach >= 0 else []
        touched = np.flatnonzero((left <= at) & (right >= at) & (depth <= reach))
        for i in touched:
            keys[i] = edge[depth[i]]
    conv_id = RangeMinimum(rows["conv_id"].to_numpy()).over(left, right)
    ends = np.full(len(row), None, object)
    ends[offset + fresh - 1] = rows["ends"].to_pylist()
    has_parent = depth > 0
    return pa.table({
        "shared": pa.array(keys, pa.binary()),
        "parent_shared": pa.array(np.where(has_parent, keys[parent], None), pa.binary()),
        "conv_id": conv_id, "depth": depth,
        "parent_conv_id": pa.array(conv_id[parent], mask=~has_parent),
        "n_convs": members, "n_children": children,
        "n_leaves": leaves[right + 1] - leaves[left], "saved_tokens": saved,
        "ends_sha256": pa.array(ends, pa.string())})


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turns).

    A node is named by its depth (number of turns) and its members' smallest
    ``conv_id``; the root has depth 0 and every conversation as member.  Also the
    parent's conv_id, members, children, leaves below (itself, if it is one),
    ``saved_tokens``, the bytes spared below it if each node's last turn is kept
    once, and the digest of the members that end there.  A conversation without
    turns is a member of the root only.  No conversation gives no node."""
    rows = number_rows(distinct_threads(turns), [F.col("path")], start=0)
    block, place = F.floor(F.col("position") / BLOCK), F.col("position") % BLOCK
    near = F.when(place == 0, block - 1).when(place == BLOCK - 1, block + 1)
    blocks = F.filter(F.array(F.struct(block.alias("block"), F.lit(True).alias("own")),
                              F.struct(near.alias("block"), F.lit(False).alias("own"))),
                      lambda b: b["block"] >= 0)
    found = (rows.select("*", F.inline(blocks)).groupBy("block")
             .applyInArrow(block_nodes, f"shared binary, parent_shared binary, {NODE}"))
    nodes = stored(found, "prefix-nodes")
    over_edges = (nodes.filter("shared is not null").groupBy("shared", "depth")
                  .agg(F.max("parent_shared").alias("parent_shared"), F.min("conv_id").alias("conv_id"),
                       F.max("parent_conv_id").alias("parent_conv_id"),
                       *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves",
                                                     "saved_tokens")],
                       F.max("ends_sha256").alias("ends_sha256")))
    over_edges = stored(over_edges, "prefix-edges")
    parents = over_edges.select(F.col("shared").alias("parent_shared"),
                                F.col("conv_id").alias("known_parent"))
    every = nodes.filter("shared is null").unionByName(over_edges)
    # Most nodes have their parent in the block; in a join they would share one NULL key.
    known = F.lit(None).cast("bigint")
    inner = every.filter("parent_shared is null").withColumn("known_parent", known)
    outer = every.filter("parent_shared is not null").join(parents, "parent_shared", "left")
    return inner.unionByName(outer).select(
        "conv_id", "depth", F.coalesce("known_parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))

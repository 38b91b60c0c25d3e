"""The trie of conversation prefixes, with what each shared prefix saves.

Conversations are sorted by their turns, so those that share a prefix stand
together, and neighbours share as much as any two.  Joining neighbours in
falling order of their common prefix builds the trie from its leaves: every
join creates the node where two conversations part.  The sorted table is cut
into blocks whose forests are built side by side; a prefix that reaches over
the edge of a block is contracted to one row per block, and these rows add up
to its node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perivox.session import materialize

# Bytes of a turn's digest.
DIGEST = 16
# Turns in a block, which a task holds at a time.
BLOCK_TURNS = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

# A node, or a block's share of one that reaches the edge of the block: ``name``
# then stands for its prefix, and ``parent`` for its parent's, if that reaches
# the edge.  ``here`` and ``covered`` count the joins inside the node that are at
# its own depth, and those whose left side the right one repeats or continues;
# ``shared`` sums the characters up to the joins.  ``above`` and ``through`` are
# the characters before and after the node's last text.
NODES = """block long, depth long, conv_id long, parent_conv_id long, name binary, parent binary,
    first boolean, last boolean, n_convs long, n_ends long, here long, covered long, shared long,
    above long, through long, ends string"""


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``sizes`` of every conversation.

    ``path`` holds one digest per turn, in order, and ``sizes`` the texts'
    numbers of characters.  A conversation takes twenty bytes per turn here.
    """
    said = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    digest = F.unhex(F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said)))
    rows = turns.select("conv_id", F.struct(
        "turn", digest.alias("digest"), F.length(said[1]).alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.array_join(F.transform("said.digest", F.hex), "").alias("hex"),
                          F.col("said.size").alias("sizes")).select(
        "conv_id", F.unhex("hex").alias("path"), "sizes")


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths share from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // DIGEST
    differing = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differing.argmax()) // DIGEST


def _names(path: bytes) -> list[bytes]:
    """A name for each prefix of a path, the empty one first."""
    running, names = hashlib.md5(), []
    for at in range(0, len(path) + DIGEST, DIGEST):
        names.append(running.digest())
        running.update(path[at:at + DIGEST])
    return names


def forest(block: int, ids: list[int], keys: list[bytes], sizes: list[list[int]]) -> list[list]:
    """All nodes of a block of sorted conversations, as rows of ``NODES``.

    ``ends`` is the digest of a whole node's conversations that end there; of a
    share it is their list.
    """
    n = len(ids)
    characters = [[0, *np.cumsum(size, dtype=np.int64).tolist()] for size in sizes]
    common = [0, *(_common(a, b) for a, b in zip(keys, keys[1:]))]
    first, last = _names(keys[0]), _names(keys[-1])
    # Union-find over neighbours: a group is a range of conversations, led by the first.
    leader, stop = list(range(n)), list(range(1, n + 1))
    smallest, depth = list(ids), [len(key) // DIGEST for key in keys]
    n_ends, here, covered, shared = [1] * n, [0] * n, [0] * n, [0] * n
    children: list[list[list]] = [[] for _ in range(n)]  # rows that wait for their parent
    rows: list[list] = []

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    def climb(g: int, to: int) -> None:
        """Write the nodes of a group from its depth to just below the depth ``to``."""
        for d in range(depth[g], to, -1):
            name = first[d] if g == 0 else last[d] if stop[g] == n else None
            for row in children[g]:
                row[3], row[5] = smallest[g], name
            ends = ",".join(map(str, ids[g:g + n_ends[g]]))
            if name is None:
                ends = hashlib.sha256(ends.encode()).hexdigest() if ends else NO_ENDS
            row = [block, d, smallest[g], None, name, None, g == 0, stop[g] == n, stop[g] - g, n_ends[g],
                   here[g], covered[g], shared[g], characters[g][max(d - 1, 0)], characters[g][d], ends]
            rows.append(row)
            children[g] = [row]
            n_ends[g] = here[g] = 0
        depth[g] = min(depth[g], to)

    for right in sorted(range(1, n), key=lambda i: -common[i]):
        at, a, b = common[right], find(right - 1), find(right)
        climb(a, at)
        climb(b, at)
        leader[b], stop[a], smallest[a] = a, stop[b], min(smallest[a], smallest[b])
        n_ends[a] += n_ends[b]
        here[a] += here[b] + 1
        covered[a] += covered[b] + (len(keys[right - 1]) == at * DIGEST)
        shared[a] += shared[b] + characters[right][at]
        children[a] += children[b]
    climb(0, -1)
    return rows


def forests(sorted_paths: DataFrame, block_turns: int) -> DataFrame:
    """The forests of all blocks of a table of ``paths`` that is sorted over its partitions."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: list[tuple[int, bytes, list[int]]] = []
        turns = 0

        def build() -> pa.RecordBatch:
            columns = zip(*forest(block, *map(list, zip(*held))))
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and turns + len(row[2]) > block_turns:
                    yield build()
                    block, held, turns = block + 1, [], 0
                held.append(row)
                turns += len(row[2]) + 1
        if held:
            yield build()

    schema = to_arrow_schema(StructType.fromDDL(NODES))
    return sorted_paths.mapInArrow(work, NODES)


def _joints(edge: DataFrame) -> DataFrame:
    """Where each block's last conversation joins the first one of the next block.

    ``at`` is the depth that they share, ``through`` the characters up to it,
    and ``covers`` tells whether the last conversation ends there.  There is
    one row per block, so the order of the blocks is a small window.
    """
    blocks = edge.where("depth = 0").select(
        "block", F.lead("block").over(Window.orderBy("block")).alias("next")).where("next IS NOT NULL")
    following = edge.where("first").select(F.col("block").alias("next"), "name", F.lit(True).alias("both"))
    return (edge.where("last").join(blocks, "block").join(following, ["next", "name"], "left")
            .groupBy("block").agg(F.max(F.when(F.col("both"), F.struct("depth", "through"))).alias("joint"),
                                  F.max("depth").alias("length"))
            .select("block", F.col("joint.depth").alias("at"), F.col("joint.through").alias("joint_through"),
                    (F.col("joint.depth") == F.col("length")).cast("long").alias("covers")))


def _hash_ends(edge: DataFrame) -> DataFrame:
    """``name`` and the digest of its blocks' lists of ends, read one after another."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for found, ends in zip(*(column.to_pylist() for column in batch.columns)):
                if found != name:
                    if name is not None:
                        done.append((name, running.hexdigest()))
                    name, running = found, hashlib.sha256(ends.encode())
                else:
                    running.update(b"," + ends.encode())
            yield pa.record_batch([pa.array([x[0] for x in done], pa.binary()),
                                   pa.array([x[1] for x in done], pa.string())], ["name", "ends"])
        if name is not None:
            yield pa.record_batch([pa.array([name], pa.binary()), pa.array([running.hexdigest()])],
                                  ["name", "ends"])

    lists = edge.where("n_ends > 0").select("name", "ends", "block")
    ordered = lists.repartition("name").sortWithinPartitions("name", "block").select("name", "ends")
    return ordered.mapInArrow(work, "name binary, ends string")


def _merge(edge: DataFrame) -> DataFrame:
    """One row per prefix that reaches the edge of a block, from its shares in all blocks."""
    joined = F.col("last") & (F.col("depth") <= F.col("at"))
    plus = lambda column, more: F.sum(F.col(column) + F.when(joined, more).otherwise(0)).alias(column)
    merged = edge.join(_joints(edge), "block", "left").groupBy("name").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"),
        plus("here", (F.col("depth") == F.col("at")).cast("long")), plus("covered", F.col("covers")),
        plus("shared", F.col("joint_through")), F.first("above").alias("above"))
    return merged.join(_hash_ends(edge), "name", "left").withColumn("ends", F.coalesce("ends", F.lit(NO_ENDS)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct prefix of the conversations in ``turns``, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are equal
    if role and text are, with null as empty.  A conversation's turns follow
    ``turn``, null first, and equal numbers follow a digest of the turn, so the
    order of the rows never matters.  Repeated rows are turns of their own.
    Turns without a conversation id belong to none and are left out.
    ``conversations`` may add ids that have no turns.

    Per prefix: ``conv_id`` (the smallest that starts with it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (longest
    prefixes that start with it), ``saved_tokens`` (characters that need not be
    processed again if each prefix in its subtree is processed once) and
    ``ends_sha256`` (digest of the ids of the conversations that end here, in
    order).  Without conversations there is no row.
    """
    ordered = paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id")
    nodes = materialize(forests(ordered, block_turns), "forests")
    edge = nodes.where("name IS NOT NULL")
    merged = materialize(_merge(edge), "edge-nodes")
    inner = nodes.where("name IS NULL")
    parents = merged.select(F.col("name").alias("parent"), F.col("conv_id").alias("merged_parent"))
    # A popular prefix has children in every block, so these look for it in their own.
    by_block = edge.select("block", F.col("name").alias("parent")).join(parents, "parent")
    found = inner.where("parent IS NOT NULL").join(by_block, ["block", "parent"])
    whole = (merged.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("merged_parent"))
             .unionByName(found.withColumn("parent_conv_id", F.col("merged_parent")), allowMissingColumns=True)
             .unionByName(inner.where("parent IS NULL"), allowMissingColumns=True))
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        (F.col("here") + 1 - F.col("n_ends")).alias("n_children"),
        (F.col("n_convs") - F.col("covered")).alias("n_leaves"),
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"))

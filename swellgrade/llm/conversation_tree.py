"""The tree of shared conversation beginnings, built from vertical bitmaps.

Conversations that start with the same turns share a node for each of them; a
cache of model states needs each node once. Conversations are dealt to shards.
A shard keeps, for each position and turn, a bitset of its conversations; the
bitset of a node and those of the next position give its children, their
numbers of conversations and the conversations that end there. Shards name a
node by a digest of its turns, so that Spark can add their parts up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellgrade.sources.sinks import keep

# A shard ends with so many conversations or turns, even within a conversation.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 17
ROOT = bytes(16)
PARTS = "node binary, parent binary, depth int, conv_id long, n_convs long, chars long, n_ends long, ends array<long>"


class Shard:
    """Some conversations, or pieces of them, in ascending order of their ids."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.turns: list[list[bytes]] = []
        self.chars: dict[bytes, int] = {}
        self.size = 0
        # Where the pieces start: node and depth; the root for whole conversations.
        self.starts: dict[tuple[bytes, int], int] = defaultdict(int)

    def start(self, conv_id: int, node: bytes = ROOT, depth: int = 0) -> None:
        self.starts[node, depth] |= 1 << len(self.ids)
        self.ids.append(conv_id)
        self.turns.append([])

    def add(self, turn: bytes, chars: int) -> None:
        self.turns[-1].append(turn)
        self.chars[turn] = chars
        self.size += 1

    def nodes(self, unfinished: bool = False) -> tuple[list[tuple], tuple[bytes, int]]:
        """Rows of `PARTS`, and the node and depth of the last conversation's last turn.

        With `unfinished`, the last conversation goes on in another shard, so
        it ends nowhere in this one.
        """
        holders: dict[tuple[int, bytes], int] = defaultdict(int)
        ending: dict[int, int] = defaultdict(int)
        for i, turns in enumerate(self.turns):
            for at, turn in enumerate(turns):
                holders[at, turn] |= 1 << i
            ending[len(turns)] |= 1 << i
        last = 1 << (len(self.ids) - 1)
        reached = (ROOT, 0)
        rows = []
        for (start, start_depth), members in self.starts.items():
            todo = [(start, None, 0, members, 0)]
            while todo:
                node, parent, at, members, chars = todo.pop()
                ends = members & ending[at]
                if ends & last:
                    reached = node, start_depth + at
                    ends ^= last if unfinished else 0
                going_on = members & ~ending[at]
                if parent is not None or start == ROOT or ends:
                    found = list(_bits(ends))
                    # A piece's first node was counted where the piece before it ended.
                    counted = 0 if parent is None and start != ROOT else members.bit_count()
                    rows.append((node, parent, start_depth + at, self.ids[_lowest(members)], counted, chars, len(found), [self.ids[i] for i in found]))
                while going_on:
                    turn = self.turns[_lowest(going_on)][at]
                    child = members & holders[at, turn]
                    todo.append((hashlib.blake2b(node + turn, digest_size=16).digest(), node, at + 1, child, self.chars[turn]))
                    going_on &= ~child
        return rows, reached


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard, from turns sorted by conversation and position."""
    names = [field.split()[0] for field in PARTS.split(", ")]
    types = [pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names=names)

    shard, current = Shard(), None
    for batch in batches:
        for conv_id, turn, chars in zip(*(batch[name].to_pylist() for name in ("conv_id", "key", "chars")), strict=True):
            if conv_id != current:
                if len(shard.ids) >= SHARD_CONVERSATIONS or shard.size >= SHARD_TURNS:
                    yield batch_of(shard.nodes()[0])
                    shard = Shard()
                shard.start(conv_id)
                current = conv_id
            if turn is None:
                continue
            if shard.size >= 2 * SHARD_TURNS:  # a very long conversation
                rows, reached = shard.nodes(unfinished=True)
                yield batch_of(rows)
                shard = Shard()
                shard.start(conv_id, *reached)
            shard.add(turn, chars)
    if shard.ids:
        yield batch_of(shard.nodes()[0])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from rows sorted by node and id; holds one node's digest at a time."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for at, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if at == node:
                digest.update(b",%d" % conv_id)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = at, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in done], pa.binary()), pa.array([row[1] for row in done], pa.string())], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    The root (depth 0) is the empty beginning that all share; a node of depth d
    is a distinct sequence of d turns. Columns: `conv_id`, the smallest id of
    the conversations that start so; `depth`; `parent_conv_id`, null for the
    root; `n_convs` of them; `n_children`; `n_leaves` and `saved_tokens` over
    the node and all below it: childless nodes, and the characters of the last
    turns that needn't be processed again; `ends_sha256` of the ascending,
    comma-joined ids of the conversations that end there.

    Turns are taken in order of `turn`, null first; turns with the same number
    in a fixed order of their content. A null role or text counts as empty.
    Repeated rows are turns of their own. Rows without a conv_id are left out.
    `conversations` (conv_id) may name further conversations that have no turn.
    An empty table has no nodes.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(content.cast("binary"))).alias("key"), F.length(text).alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    # By a hash of the id: a union of inputs that are each partitioned by the id itself would not be dealt anew.
    dealt = rows.where("conv_id is not null").repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "key")
    parts = keep(dealt.select("conv_id", "key", "chars").mapInArrow(_shard_nodes, PARTS), "tree-parts")
    merged = parts.groupBy("node").agg(
        F.max("parent").alias("up"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.max("chars").alias("chars"), F.sum("n_ends").alias("n_ends"),
    )
    nodes = merged.select(
        "node", "up", "depth", "conv_id", "n_convs", F.lit(None).cast("long").alias("parent_conv_id"), F.lit(0).cast("long").alias("n_children"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    totals = _subtree_totals(keep(nodes, "tree-nodes"))
    ends = parts.where("n_ends > 0").select("node", F.explode("ends").alias("conv_id")).repartition("node").sortWithinPartitions("node", "conv_id")
    digests = ends.mapInArrow(_digests, "node binary, ends_sha256 string")
    return totals.join(digests, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """`nodes` with leaves and savings summed over all below, and the columns about children and parents filled.

    In each round a node hands its sum to the ancestor at twice the distance
    of the round before, so the rounds grow with the logarithm of the depth.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    distance = 1
    while distance <= deepest:
        below = nodes.where("up is not null").groupBy(F.col("up").alias("node"))
        below = below.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"), F.count("*").alias("n_below"))
        above = nodes.select(F.col("node").alias("up"), F.col("up").alias("next_up"), F.col("conv_id").alias("up_conv_id"))
        first = distance == 1
        nodes = keep(
            nodes.join(below, "node", "left").join(above, "up", "left").select(
                "node", F.col("next_up").alias("up"), "depth", "conv_id", "n_convs",
                F.col("up_conv_id" if first else "parent_conv_id").alias("parent_conv_id"),
                F.coalesce("n_below", F.lit(0)).alias("n_children") if first else F.col("n_children"),
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            ),
            "tree-nodes",
        )
        distance *= 2
    return nodes

"""A trie of conversations: what they share from their beginnings, and what sharing saves.

Every beginning of a conversation is known by a digest.  Subtrees of a bounded
number of turns are written as balanced parentheses, many to a task.  The nodes
above them, which very many conversations share, are merged by joins, so neither
a frequent beginning nor a very long conversation has to fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.parentheses import Parentheses
from contrail.llm.work_tables import shuffle_width, totals_before, written

NODE = ["depth", "high", "low"]
PARENT = ["depth", "up_high", "up_low"]
TOP = ["top_depth", "top_high", "top_low"]
# Characters that order turns with the same number and role; their digest settles the rest.
HEAD_CHARACTERS = 64
NODES_AT_ONCE = 50_000
IDS_PER_BLOCK = 256

SHARD_COLUMNS = [*NODE, "up_high", "up_low", "conv_id", "n_convs", "size"]
SHARD = (
    "depth bigint, high bigint, low bigint, up_high bigint, up_low bigint, conv_id bigint, n_convs bigint,"
    " parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, top boolean"
)


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and beginning: its depth, digest, and how many turns follow.

    Rows are put in order across partitions, so a very long conversation spreads
    over several.  Its parts are few: each partition border cuts one conversation.
    """
    rows = conversations.withColumn("at", F.lit(0)).unionByName(
        turns.withColumn("at", F.lit(1)), allowMissingColumns=True
    )
    order = ["id", "at", F.col("turn").asc_nulls_first(), "role", "head", "high"]
    placed = written(
        rows.repartitionByRange(shuffle_width(turns), *order)
        .sortWithinPartitions(*order)
        .select("id", "at", "high", "low", "size", F.monotonically_increasing_id().alias("row"))
        .withColumn("part", F.shiftright("row", 33)),
        "conversation-turns",
    )
    others = Window.partitionBy("id").orderBy("part")
    before, after = (others.rowsBetween(*x) for x in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)))
    cut = written(
        placed.groupBy("id", "part")
        .agg(F.count(F.lit(1)).alias("turns"))
        .select("id", "part", F.sum("turns").over(before).alias("before"), F.sum("turns").over(after).alias("after"))
        .filter("before is not null or after is not null"),
        "cut-conversations",
    )

    none = F.lit(0).cast("long")
    part = Window.partitionBy("id", "part")
    upto = part.orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    place = F.row_number().over(part.orderBy("row"))
    deep = placed.join(F.broadcast(cut), ["id", "part"], "left").select(
        "id",
        "at",
        "part",
        "row",
        "size",
        "high",
        "low",
        (F.coalesce("before", none) + place - 1).alias("depth"),
        (F.coalesce("after", none) + F.count(F.lit(1)).over(part) - place).alias("turns_left"),
    )

    def own(*of: str) -> Column:
        return F.when(F.col("at") == 0, none).otherwise(F.xxhash64(*of))

    # A beginning's digest combines those of its turns, each taken with its depth.
    digested = deep.withColumn("own_high", own("depth", "high", "low")).withColumn("own_low", own("low", "high", "depth"))
    cut_ids = cut.select("id").distinct()
    earlier = written(
        digested.join(F.broadcast(cut_ids), "id", "left_semi")
        .groupBy("id", "part")
        .agg(F.bit_xor("own_high").alias("own_high"), F.bit_xor("own_low").alias("own_low"))
        .select(
            "id",
            "part",
            F.bit_xor("own_high").over(before).alias("before_high"),
            F.bit_xor("own_low").over(before).alias("before_low"),
        ),
        "cut-digests",
    )
    whole = digested.join(F.broadcast(earlier), ["id", "part"], "left")
    for half in ("high", "low"):
        own_digest = F.bit_xor(f"own_{half}").over(upto)
        whole = whole.withColumn(half, own_digest.bitwiseXOR(F.coalesce(f"before_{half}", none)))
    return written(
        whole.select(
            "id",
            *NODE,
            F.col("high").bitwiseXOR(F.col("own_high")).alias("up_high"),
            F.col("low").bitwiseXOR(F.col("own_low")).alias("up_low"),
            "size",
            "turns_left",
        ),
        "conversation-steps",
    )


def _encoded_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree figures of whole units, which arrive one after another with parents before children."""
    rows: list[tuple] = []
    tops: list[tuple] = []
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for top, row in zip(zip(*columns[:3]), zip(*columns[3:])):
            if len(rows) >= NODES_AT_ONCE and top != tops[-1]:
                yield _encoded(rows)
                rows, tops = [], []
            rows.append(row)
            tops.append(top)
    if rows:
        yield _encoded(rows)


def _encoded(rows: list[tuple]) -> pa.RecordBatch:
    places = {row[:3]: k for k, row in enumerate(rows)}
    parents = [places.get((depth - 1, *up), -1) for depth, _, _, *up in (row[:5] for row in rows)]
    children: list[list[int]] = [[] for _ in rows]
    for k, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(k)
    bits, order = bytearray(), []
    waiting = [k for k, parent in enumerate(parents) if parent < 0]
    while waiting:
        k = waiting.pop()
        bits.append(k >= 0)
        if k >= 0:
            order.append(k)
            waiting.append(-1)  # closes the node once its children are done
            waiting += children[k]

    *keys, ids, members, sizes = (np.array(c, np.int64)[order] for c in zip(*rows))
    tree = Parentheses(np.frombuffer(bits, np.uint8))
    closes = tree.closes()
    above = np.array(parents)[order]
    parent_ids = np.array([row[5] for row in rows])[above]
    columns = [
        *keys,
        ids,
        members,
        pa.array(parent_ids, mask=above < 0),
        np.array([len(children[k]) for k in order]),
        tree.leaves(closes),
        tree.sums((members - 1) * sizes, closes),
        above < 0,
    ]
    names = [c.split()[0] for c in SHARD.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in blocks and in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        found = []
        *keys, texts = (c.to_pylist() for c in batch.columns)
        for key, text in zip(zip(*keys), texts):
            if key != node:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield _digest_rows(found)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*found) if found else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*NODE, "ends_sha256"])


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    unit_turns: int = 20_000,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one, as a node.

    Turns are ordered by ``turn_col``, null first; those with the same number by
    role and text.  Beginnings are equal if all their roles and texts are.

    Returns ``conv_id`` (the smallest id among the conversations that start so),
    ``depth`` (turns), ``parent_conv_id`` (null for the empty beginning),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included), ``saved_tokens`` (bytes of text that storing the
    subtree's turns once saves; a byte counts as a token) and ``ends_sha256``
    (SHA-256 of the ids of conversations that end here, ascending, with commas).

    ``conversations`` may add ids of conversations without any turn.  Null roles
    and texts count as empty; rows without an id are left out; repeated rows are
    turns of their own.  Without conversations the result is empty.

    Subtrees with up to ``unit_turns`` turns below their top are encoded whole.
    """
    empty = F.lit("")
    text, role = F.coalesce(text_col, empty), F.coalesce(role_col, empty)
    turns = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.substring(text, 1, HEAD_CHARACTERS).alias("head"),
        F.xxhash64(role, text).alias("high"),
        F.xxhash64(F.lit(1), text, role).alias("low"),
        F.octet_length(text).cast("long").alias("size"),
    )
    ids = turns.select("id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")).dropna())
    steps = _steps(turns, ids.distinct())

    none = F.lit(0).cast("long")
    nodes = written(
        steps.groupBy(*NODE, "up_high", "up_low").agg(
            F.min("id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.coalesce(F.max("size"), none).alias("size"),
            F.sum("turns_left").alias("turns_below"),
        ),
        "trie-nodes",
    )
    spine = written(nodes.filter(F.col("turns_below") > unit_turns), "trie-spine")

    # Turns below a node become fewer with depth, so a conversation enters its unit once.
    key = F.struct(*NODE)
    in_unit = steps.join(spine.select(*NODE, F.lit(1).alias("shared")), NODE, "left").filter("shared is null")
    tops = written(in_unit.groupBy("id").agg(F.min(key).alias("top")), "trie-units")
    units = (
        nodes.filter(F.col("turns_below") <= unit_turns)
        .join(tops, F.col("conv_id") == F.col("id"))
        .select(*(F.col("top")[c].alias(t) for c, t in zip(NODE, TOP)), *SHARD_COLUMNS)
        .repartition(*TOP)
        .sortWithinPartitions(*TOP, "depth")
    )
    encoded = written(units.mapInArrow(_encoded_units, SHARD), "trie-encoded")

    merged = _merged_spine(steps, spine, encoded)
    above = spine.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("high").alias("up_high"),
        F.col("low").alias("up_low"),
        F.col("conv_id").alias("spine_conv_id"),
    )
    whole = (
        encoded.drop("top")
        .unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")))
        .join(above, PARENT, "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("spine_conv_id"))))
    )

    block = F.floor(F.col("id") / IDS_PER_BLOCK).alias("block")
    listed = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    ends = (
        steps.filter("turns_left = 0")
        .groupBy(*NODE, block)
        .agg(listed.alias("ids"))
        .repartition(*NODE)
        .sortWithinPartitions(*NODE, "block")
        .select(*NODE, "ids")
        .mapInArrow(_end_digests, "depth bigint, high bigint, low bigint, ends_sha256 string")
    )
    return whole.join(ends, NODE, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(empty, 256)).alias("ends_sha256"),
    )


def _merged_spine(steps: DataFrame, spine: DataFrame, encoded: DataFrame) -> DataFrame:
    """Figures of the nodes above the units.

    Each unit and each of these nodes counts along the path of its smallest
    conversation, where it is added to all nodes above.
    """
    none = F.lit(0).cast("long")
    saved = F.when(F.col("id") == F.col("conv_id"), (F.col("n_convs") - 1) * F.col("node_size")).otherwise(none)
    paths = steps.select("id", *NODE).join(
        spine.select(*NODE, "conv_id", "n_convs", F.col("size").alias("node_size")), NODE
    )
    paths = written(paths.select("id", *NODE, saved.alias("own"), (-F.col("depth")).alias("upwards")), "trie-paths")
    tops = encoded.filter("top")
    units = written(tops.select(F.col("conv_id").alias("id"), "n_leaves", "saved_tokens"), "unit-totals")
    sums = (
        totals_before(paths, ["id"], "upwards", "own")
        .join(units, "id", "left")
        .groupBy(*NODE)
        .agg(
            F.sum(F.coalesce("n_leaves", none)).alias("n_leaves"),
            F.sum(F.col("own") + F.col("before") + F.coalesce("saved_tokens", none)).alias("saved_tokens"),
        )
    )
    below = tops.select(*PARENT).unionByName(spine.select(*PARENT)).filter("depth > 0")
    children = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_high").alias("high"), F.col("up_low").alias("low"))
    own = spine.select(*NODE, "up_high", "up_low", "conv_id", "n_convs")
    return own.join(sums, NODE).join(children.agg(F.count(F.lit(1)).alias("n_children")), NODE)

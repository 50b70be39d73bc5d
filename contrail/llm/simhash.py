"""Near duplicates by SimHash fingerprints and covering bit masks.

Fingerprints within ``distance`` bits are found exactly.  Every bit gets a
non-zero vector of ``distance + 1`` bits, and every such vector makes a mask of
the bits whose vectors have an odd product with it.  Any ``distance`` differing
bits leave at least one of the masks untouched, so a close pair agrees under
that mask and meets in its table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.components import connected_components
from contrail.llm.work_tables import written

BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and blanks count
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - size].tolist()]
    shingles = (joined[a : b - 1] for a, b in zip(starts, ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(starts))
    set_bits = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[k : k + (1 << 16)].astype(">u8")).view(np.uint8)
        set_bits += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def covering_masks(distance: int) -> list[int]:
    """Masks of 64 bits such that any ``distance`` bits lie outside at least one of them."""
    vectors = range(1, 1 << (distance + 1))
    of_bit = [vectors[b % len(vectors)] for b in range(BITS)]
    return [sum(1 << b for b in range(BITS) if (of_bit[b] & v).bit_count() % 2) for v in vectors]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges that connect the (fingerprint, node) rows within ``distance`` bits.

    In a table's bucket only the unmasked bits can differ.  Fingerprints that
    share a bucket are not paired with each other: each goes to the points that
    it reaches by turning half of ``distance`` unmasked bits, and those that
    meet in a point are linked to the least of them.  So the work grows with
    the number of fingerprints in a bucket, not with its square.
    """
    masks = covering_masks(distance)
    tables = prints.select(
        "*", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("table", "bucket")
    )
    shared = written(
        tables.groupBy("table", "bucket")
        .agg(F.min("node").alias("least"), F.max("node").alias("largest"))
        .filter("least != largest")
        .select("table", "bucket"),
        "simhash-buckets",
    )
    near, far = distance // 2, -(-distance // 2)
    turns = []
    for mask in masks:
        unmasked = [b for b in range(BITS) if not mask >> b & 1]
        turned = (c for n in range(far + 1) for c in combinations(unmasked, n))
        turns.append(F.array(*(F.struct(F.lit(_signed(sum(1 << b for b in c))).alias("bits"), F.lit(len(c)).alias("n")) for c in turned)))
    of_table = F.coalesce(*(F.when(F.col("table") == k, t) for k, t in enumerate(turns)))
    points = (
        tables.join(shared, ["table", "bucket"], "left_semi")
        .select("node", "fingerprint", F.explode(of_table).alias("turn"))
        .select("node", F.col("fingerprint").bitwiseXOR(F.col("turn.bits")).alias("point"), "turn.n")
    )
    # A point has at most as many visitors as there are turns.
    centre = F.min(F.when(F.col("n") <= near, F.col("node")))
    met = points.groupBy("point").agg(centre.alias("centre"), F.collect_set("node").alias("nodes"))
    return (
        met.filter(F.size("nodes") > 1)
        .select("centre", F.explode("nodes").alias("node"))
        .filter("centre is not null and centre != node")
        .select(F.greatest("centre", "node").alias("high"), F.least("centre", "node").alias("low"))
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (a long) and ``component_id``.

    Texts are lower-cased (A-Z) and cut into words at ASCII blanks; shorter
    texts are one shingle.  Documents whose fingerprints differ in at most
    ``distance`` bits are linked, and a component is named by the smallest id
    that links reach.

    A null text counts as empty; documents without words have fingerprint 0 and
    are linked like others.  Rows that repeat an id are linked by their own texts
    and through that id.  A row without an id takes the component of its
    fingerprint, null if it has none.  An empty table gives no rows; other columns are ignored.
    """
    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())]
    )

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=schema.names)

    hashed = written(docs.select(id_col, text_col).mapInArrow(fingerprints, schema), "fingerprints")
    # Equal fingerprints are one node, named by the smallest id.
    nodes = written(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("documents")),
        "simhash-nodes",
    )
    named = nodes.filter("node is not null")
    links = _close_links(named.select("fingerprint", "node"), distance)
    components = connected_components(links)
    grouped = written(
        named.join(components, "node", "left")
        .filter("documents > 1 or component is not null")
        .select("fingerprint", F.coalesce("component", "node").alias("component")),
        "simhash-components",
    )
    return hashed.join(grouped, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", F.coalesce("component", "id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that name their component, so one document of each stays.

    Rows that repeat a kept id stay with it, and so do all rows without an id.
    """
    found = near_duplicates(docs, shingle, distance, id_col, text_col)
    dropped = written(
        found.filter(F.col("component_id") != F.coalesce(id_col, "component_id"))
        .select(F.col(id_col).alias("dropped_id"))
        .distinct(),
        "near-duplicates",
    )
    rows = docs.select(F.struct("*").alias("document"))
    return rows.join(
        dropped.hint("shuffle_hash"), F.col("document")[id_col] == F.col("dropped_id"), "left_anti"
    ).select("document.*")

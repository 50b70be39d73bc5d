"""Packing documents into training sequences with balanced attention cost.

A piece of n tokens costs about ``6 * hidden_size * n + n * n`` (projections
and feed-forward grow linearly, attention quadratically).  Pieces are dealt in
descending order, each to the cheapest sequence that still has room.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from contrail.llm.tokenizer import Tokenizer

# Sequences dealt to at a time: a pool of about a million tokens at length 2048.
SEQUENCES_PER_POOL = 512


class _Pool:
    """Documents waiting for a sequence, cut to pieces of at most ``length`` tokens."""

    def __init__(self, length: int, hidden_size: int):
        self.length, self.hidden_size = length, hidden_size
        self.pieces: list[tuple] = []  # heap of (-tokens, order, document, start, ids)
        self.tokens = self.order = 0

    def put(self, document: tuple, start: int, ids: np.ndarray) -> None:
        heapq.heappush(self.pieces, (-len(ids), self.order, document, start, ids))
        self.order += 1
        self.tokens += len(ids)

    def add(self, doc_id, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.length):
            self.put((doc_id, len(ids)), start, ids[start : start + self.length])

    def deal(self, last: bool) -> Iterator[tuple]:
        """Fills sequences; what is left of the pool waits, or at the end gets power-of-two lengths.

        The lengths add up to the tokens dealt, so every sequence is filled.
        """
        full, rest = divmod(self.tokens, self.length)
        lengths = [self.length] * full
        if last:
            lengths += [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        length = np.array(lengths, np.int64)
        room, cost = length.copy(), np.zeros(len(length))
        free = int(room.sum())
        while free:
            _, _, document, start, ids = heapq.heappop(self.pieces)
            self.tokens -= len(ids)
            cheapest = int(np.where(room >= len(ids), cost, np.inf).argmin())
            if room[cheapest] < len(ids):
                cheapest = int(room.argmax())
                cut = int(room[cheapest])
                self.put(document, start + cut, ids[cut:])
                ids = ids[:cut]
            n = len(ids)
            yield document, start, ids, cheapest, int(length[cheapest] - room[cheapest])
            room[cheapest] -= n
            cost[cheapest] += 6 * self.hidden_size * n + n * n
            free -= n


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = 2048,
    separator: int = 1,
    hidden_size: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Packs every document, followed by the separator token, into sequences of ``length`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``token_ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (with the separator), ``sequence_id`` and ``offset`` in the
    sequence.  Each task packs its own rows in pools of bounded size, so
    nothing is shuffled; at its end at most ``log2(length)`` shorter sequences
    take the rest, each with a power of two as length, so none needs padding.

    A null text counts as empty and gives the separator alone.  Null or
    repeated ids are kept as they are, each row packed as its own document.
    An empty table gives no rows; other columns are ignored.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        end = np.array([separator], np.uint32)
        pool = _Pool(length, hidden_size)
        sequence = TaskContext.get().partitionId() << 32
        id_type = None

        def dealt(last: bool) -> pa.RecordBatch:
            nonlocal sequence
            pieces = list(pool.deal(last))
            rows = [
                (doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, sequence + k, offset)
                for (doc_id, doc_tokens), start, ids, k, offset in pieces
            ]
            sequence += 1 + max(k for *_, k, _ in pieces)
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            id_type = batch.column(0).type
            texts = (t.as_py() or "" for t in batch.column(1))
            for doc_id, ids in zip(batch.column(0), encode(texts)):
                pool.add(doc_id.as_py(), np.concatenate([ids, end]))
                if pool.tokens >= SEQUENCES_PER_POOL * length:
                    yield dealt(last=False)
        if pool.tokens:
            yield dealt(last=True)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)

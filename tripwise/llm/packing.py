"""Pack documents' tokens into sequences of a fixed length with as few sequences as possible.

The plan is made from the histogram of piece lengths alone: best fit, longest
lengths first, over counts of equal pieces and equal sequences.  Its size
depends on the sequence length, never on the number of documents.  Documents
then take the planned places by their rank among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.byte_bpe import ByteBpe
from tripwise.llm.common import staged
from tripwise.session import ship_by_value

ship_by_value(__name__)

#: Pieces of one length that are ranked by one task, about.
RANKED_TOGETHER = 200_000


def cut(documents: DataFrame, tokenizer: str, separator: int, capacity: int) -> DataFrame:
    """Token counts of ``documents`` (doc_id, text) in pieces of at most ``capacity``.

    A document is its text's ids followed by ``separator``; null text counts
    as empty.  Only longer documents are cut, so that all pieces but the first
    are full.  Returns doc_id, piece, start, length and the CRC-32 of the
    piece's ids as unsigned little-endian 32-bit integers.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = ByteBpe.of(tokenizer), np.uint32(separator).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(bpe.encode(text.as_py() or "") + end)
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            if rows:
                doc_id, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces: rows of length, first rank, number, first sequence, offset.

    The pieces of a length with ranks from ``first rank`` on go to as many
    consecutive sequences, each at ``offset``.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    open_at: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, number)
    rooms: list[int] = []
    made = 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in open_at:
                open_at[room] = []
                insort(rooms, room)
            open_at[room].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], rooms[at]
            else:
                room, first, n = capacity, made, -(-left // (capacity // length))
                made += n
            each = min(room // length, left)
            used = min(n, left // each)
            for k in range(each):
                rows.append((length, rank, used, first, capacity - room + k * length))
                rank += used
            left -= used * each
            leave(room - each * length, first, used)
            leave(room, first + used, n - used)
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length from 1 to capacity, any others).

    ``pieces`` is read three times: pass a written table.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not lengths:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    places = plan(lengths, capacity)
    parts = -(-max(lengths.values()) // RANKED_TOGETHER)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1)
    ranked = ranked.join(bases, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_base")).drop("_part", "_base")
    order = np.lexsort((places[:, 1], places[:, 0]))
    length, rank, _, sequence, offset = places[order].T
    keys = length << 44 | rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch["_rank"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() << 44 | ranks, "right") - 1
            kept = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sequence[at] + ranks - rank[at]), pa.array(offset[at])], [*kept, "sequence_id", "offset"])

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def pack_documents(documents: DataFrame, tokenizer: str, separator: int = 0, capacity: int = 2048) -> DataFrame:
    """``cut`` and ``pack`` for a table of texts."""
    return pack(staged(cut(documents, tokenizer, separator, capacity), "token-pieces"), capacity)

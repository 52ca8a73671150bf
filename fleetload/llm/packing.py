"""Packing of tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from fleetload.llm.byte_bpe import ranks_of_definition
from fleetload.llm.tables import numbered, staged
from fleetload.session import ship_package

#: The way byte-level BPE vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def fast_encoder(definition: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE tokenizer definition (JSON), several times as fast.

    Special tokens in a text are ordinary text.
    """
    ranks = ranks_of_definition(definition)
    return tiktoken.Encoding("definition", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, append the end id and cut documents beyond the capacity into full pieces.

    A cut document's first piece holds what is left over, all others are full. Returns ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids_crc32``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = fast_encoder(shared.value).encode_to_numpy
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some = batch.slice(low, 500)
                rows = []
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist(), strict=True):
                    mine = encode(text or "", disallowed_special=()).astype("<u4").tobytes() + end
                    n, at, k = len(mine) // 4, 0, 0
                    while at < n:
                        size = min(n, (n - at) % capacity or capacity)
                        rows.append((doc_id, k, at, size, zlib.crc32(mine[4 * at : 4 * (at + size)])))
                        at, k = at + size, k + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], _PIECE_NAMES)

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Decide where pieces of each length go, from the number of pieces per length alone.

    Pieces above a third of the capacity fit at most twice into a sequence: the longest are matched first,
    each with the longest partner that fits. Shorter pieces then go, longest first, where the smallest
    sufficient gap is. Sequences in the same state are handled together as a range of ids, so the plan's size
    depends on the capacity, not on the number of documents.

    A row says: the ``count`` pieces of this ``length`` from number ``first`` on fill sequences from
    ``sequence`` on, ``each`` per sequence, starting at ``offset``.
    """
    left = {k: v for k, v in counts.items() if v}
    used = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, used[length], count, sequence, each, offset))
        used[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            gaps.setdefault(gap, []).append((sequence, count))

    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        x = large[-1]
        if not left[x]:
            large.pop()
            continue
        k = bisect.bisect_right(large, capacity - x) - 1
        while k >= 0 and not left[large[k]]:
            large.pop(k)
            k -= 1
        partner = large[k] if k >= 0 else None
        n = left[x] if partner is None else left[x] // 2 if partner == x else min(left[x], left[partner])
        if not n:  # a single piece is left of a length that pairs with itself: look for a shorter partner
            partner = next((y for y in reversed(large[:k]) if left[y]), None)
            n = 1
        put(x, n, sequences, 1, 0)
        if partner is not None:
            put(partner, n, sequences, 1, x)
        leave(capacity - x - (partner or 0), sequences, n)
        sequences += n

    for x in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[x]:
            gap = min((g for g in gaps if g >= x), default=None)
            if gap is None:
                gap, start, n = capacity, sequences, -(-left[x] // (capacity // x))
                sequences += n
            else:
                start, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
            each = gap // x
            full = min(n, left[x] // each)
            if full:
                put(x, full * each, start, each, capacity - gap)
                leave(gap - each * x, start, full)
            rest = left[x] if full < n else 0
            if rest:
                put(x, rest, start + full, each, capacity - gap)
                leave(gap - rest * x, start + full, 1)
            leave(gap, start + full + bool(rest), n - full - bool(rest))
    return pd.DataFrame(plan, columns=["length", "first", "count", "sequence", "each", "offset"], dtype="int64")


def pack_documents(docs: DataFrame, definition: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens, wasting as little as possible.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Only the number of pieces of each length
    reaches the driver (at most ``capacity`` rows); the pieces find their places in parallel by their number
    within their length. Null and empty texts are documents of one end id. Repeated rows are packed as often
    as they come. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, definition, capacity, end_id), "token-pieces")  # sorting reads its input twice
    pieces = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "sorted-pieces")
    pieces = staged(pieces.drop("rows"), "numbered-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(packing_plan(counts, capacity))

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = plan.value.sort_values(["length", "first"], ignore_index=True)
        for frame in frames:
            if frame.empty:
                continue
            frame = frame.sort_values("row", kind="stable")
            found = pd.merge_asof(frame, steps.sort_values("first", kind="stable"), left_on="row", right_on="first",
                                  by="length")
            at = found["row"] - found["first"]
            found["sequence_id"] = found["sequence"] + at // found["each"]
            found["offset"] += at % found["each"] * found["length"]
            yield found[[*_PIECE_NAMES, "sequence_id", "offset"]]

    return pieces.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")

"""Document fingerprints that can be subtracted: they tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table over the hashes of a text's paragraphs. Subtracting two of them
cancels what both texts have. What is left is peeled: a cell with a single hash reveals it, and taking it out of its
other cells reveals more. When too many differences block that, larger tables are made from the hashes and tried.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetload.llm.words import column_words, mix
from fleetload.session import ship_package

#: Cells of a fingerprint, three places for each hash.
CELLS = 24
_LAST = 2**63 - 1


def paragraph_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of the distinct paragraphs of each text, sorted by row.

    Line ends say little about size, so paragraphs end at words that their own hash selects, on average every
    fourth: an edit then changes the paragraph it is in and leaves all others as they are.
    """
    words, at = column_words(texts)
    if not len(words):
        return np.zeros(0, np.int64), words
    ends = (words & np.uint64(3)) == 0
    ends[at[1:][np.diff(at) > 0] - 1] = True
    first = np.r_[0, np.flatnonzero(ends[:-1]) + 1]
    place = np.arange(len(words)) - np.repeat(first, np.diff(np.r_[first, len(words)]))
    hashes = mix(np.add.reduceat(mix(words + mix(place.astype(np.uint64))), first))
    row = np.searchsorted(at, first, side="right") - 1
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])]
    return row[new], hashes[new]


def _places(row: np.ndarray, hashes: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each hash, one in each third of its row's table."""
    third = cells // 3
    drawn = [(mix(hashes + np.uint64(cells * 3 + j)) % np.uint64(third)).astype(np.int64) for j in range(3)]
    return np.concatenate([row * cells + j * third + x for j, x in enumerate(drawn)])


def _check(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes ^ np.uint64(0xA5A5A5A5)) >> np.uint64(40)).astype(np.int64)


def tables(row: np.ndarray, hashes: np.ndarray, rows: int, cells: int, sign: np.ndarray | int = 1) -> list[np.ndarray]:
    """Count, sum of hashes and sum of check values of every cell of ``rows`` tables."""
    at = _places(row, hashes, cells)
    sign = np.broadcast_to(sign, len(row))
    total = lambda x: np.bincount(at, np.tile(x * sign, 3), rows * cells).astype(np.int64)
    low, high = ((hashes >> np.uint64(s) & np.uint64(0xFFFFFFFF)).astype(np.float64) for s in (0, 32))
    keys = total(low).astype(np.uint64) + (total(high).astype(np.uint64) << np.uint64(32))
    return [total(np.ones(len(row))), keys, total(_check(hashes))]


def peel(count: np.ndarray, keys: np.ndarray, check: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Recover the hashes left in subtracted tables: how many for each, and whether that are all."""
    rows = len(count) // cells
    found = np.zeros(rows, dtype=np.int64)
    for _ in range(4 * cells):
        at = np.flatnonzero(np.abs(count) == 1)
        sign = count[at]
        value = np.where(sign > 0, keys[at], np.uint64(0) - keys[at])
        sound = check[at] * sign == _check(value)
        at, sign, value = at[sound], sign[sound], value[sound]
        if not len(at):
            break
        row = at // cells
        _, one = np.unique(value ^ mix(row.astype(np.uint64)), return_index=True)
        row, sign, value = row[one], sign[one], value[one]
        found += np.bincount(row, minlength=rows)
        less = tables(row, value, rows, cells, sign)
        count, keys, check = count - less[0], keys - less[1], check - less[2]
    clean = ((count == 0) & (keys == 0)).reshape(rows, cells).all(axis=1)
    return found, clean


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """Shared part of the paragraphs of each pair of texts, from 0 to 1, by subtracting and peeling their tables."""
    sizes = [np.bincount(x[0], minlength=rows) for x in (one, other)]
    differ, open_, cells = np.zeros(rows, dtype=np.int64), np.arange(rows), CELLS
    while len(open_):
        number = np.full(rows, -1)
        number[open_] = np.arange(len(open_))
        made = []
        for row, hashes in (one, other):
            own = number[row] >= 0
            made.append(tables(number[row[own]], hashes[own], len(open_), cells))
        found, clean = peel(*[a - b for a, b in zip(*made, strict=True)], cells)
        differ[open_[clean]] = found[clean]
        open_, cells = open_[~clean], cells * 4
    total = sizes[0] + sizes[1]
    return np.where(total > 0, (total - differ) / np.maximum(total + differ, 1), 1.0)


def encoded(row: np.ndarray, hashes: np.ndarray, rows: int) -> list[str]:
    """The fingerprint of each text as base64 of its cells."""
    count, keys, check = tables(row, hashes, rows, CELLS)
    cells = np.zeros(rows * CELLS, dtype=[("count", "<u4"), ("keys", "<u8"), ("check", "<u4")])
    cells["count"], cells["keys"], cells["check"] = count, keys, check & 0xFFFFFFFF
    return [base64.b64encode(x.tobytes()).decode() for x in cells.reshape(rows, CELLS)]


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version, and measure how alike the fingerprints find them.

    The edited text has its last half replaced by the beginning of the next document in the order of ``doc_id``
    (then of the text; after the last comes the first). Returns one row per document, repeated rows included:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. Null texts count as empty; rows without ``doc_id`` come last. A single document is its own next.

    Texts move once, to ranges of ``doc_id``; each range also borrows the first document of the next one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        place.alias("place"), place.cast("double").alias("value"))
    inner = texts.select("value").approxQuantile("value", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [float("-inf"), *sorted({*inner, 0.0}), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="value", outputCol="range")
    texts = ranges.transform(texts).withColumn("range", F.col("range").cast("int")).drop("value")
    heads = [tuple(x) for x in texts.groupBy("range").agg(F.min("place")).sort("range").collect()]
    lent = [(heads[(i + 1) % len(heads)][1], r) for i, (r, _) in enumerate(heads)]  # one row for each range
    lent = F.broadcast(spark.createDataFrame(lent, "place long, to int"))
    borrowed = texts.where(F.col("place").isin([x[1] for x in heads])).join(lent, "place")
    dealt = texts.withColumn("borrowed", F.lit(False)).unionByName(
        borrowed.select("doc_id", "text", "place", F.col("to").alias("range"), F.lit(True).alias("borrowed")))
    dealt = dealt.repartitionById(len(splits) - 1, F.col("range")).sortWithinPartitions("borrowed", "place", "text")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                some = some if held is None else pa.concat_batches([held, some])
                own = some.num_rows - int(np.sum(some["borrowed"].to_numpy(zero_copy_only=False)))
                n = min(own, some.num_rows - 1)
                if n:
                    yield _compared(some["doc_id"].slice(0, n), some["text"].slice(0, n + 1))
                held = some.slice(n, 1)
                if n == own:
                    return  # the next document is borrowed; further ones share its doc_id

    return dealt.select("doc_id", "text", "borrowed").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _compared(doc_ids: pa.Array, column: pa.Array) -> pa.RecordBatch:
    """Results for all texts but the last, each with the one after it."""
    texts, n = column.to_pylist(), len(doc_ids)
    edited = [x[: len(x) - len(x) // 2] + y[: len(x) // 2] for x, y in zip(texts[:-1], texts[1:], strict=True)]
    row, hashes = paragraph_hashes(column)
    own, after = row < n, row > 0
    one, following = (row[own], hashes[own]), (row[after] - 1, hashes[after])
    changed = paragraph_hashes(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(list(map(len, texts[:n])), pa.int64()),
         pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]), pa.array(encoded(*one, n)),
         pa.array(encoded(*changed, n)), pa.array(likeness(one, changed, n)), pa.array(likeness(one, following, n))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

"""Byte-level BPE: encoding of whole texts to token ids, and decoding of ids to bytes.

Texts are split into pre-tokens (letters, digits, other signs, white space) with whole-array arithmetic. A minimal
perfect hash then resolves all pre-tokens that are vocabulary entries at once. Only the rest is merged byte by byte,
with a heap over the linked bytes, and each distinct one only once per worker as long as it is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetload.llm.words import mix
from fleetload.session import ship_package

#: A blank before a visible character starts a new pre-token, so long texts can be cut there.
_CUT = re.compile(r" (?=\S)")
_PART = 1 << 18
_KNOWN = 500_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def ranks_of_lines(lines: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: a line has a token in base64 and its id, which is also its merge rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def ranks_of_definition(definition: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE definition in JSON, without special tokens.

    It spells bytes as printable characters and lists merges in the order of their ids; others are refused.
    """
    model = json.loads(definition)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(x): x for x in printable}
    spelled |= {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(printable)))}
    merges = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
    order = [model["vocab"][x] for x in merges]
    if order != sorted(order):
        raise ValueError("the tokenizer's merges are not in the order of their ids")
    return {bytes(map(spelled.__getitem__, x)): model["vocab"][x] for x in [*spelled, *merges]}


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: each key has its own number from 0 to n - 1.

    Keys that are alone in their slot of the first level take it; those that collide go to the next level.
    A key's number is the count of taken slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, base, order = keys, 0, []
        while len(left):
            slots = self._slots(left, len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(slots, minlength=2 * len(left) + 1) == 1
            self.levels.append(np.where(alone, base + np.cumsum(alone) - 1, -1))
            placed = alone[slots]
            order.append(left[placed][np.argsort(slots[placed])])
            base += int(placed.sum())
            left = left[~placed]
        self.keys = np.concatenate([*order, np.zeros(0, np.uint64)])

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return ((mix(keys + np.uint64(level)) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 if it is not one of the hashed keys."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            number = numbers[self._slots(keys[open_], level, len(numbers))]
            taken = number >= 0
            found[open_[taken]] = number[taken]
            open_ = open_[~taken]
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found


class ByteBpe:
    """Encodes and decodes with one vocabulary, given as token bytes and merge ranks that are also the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._classes = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
        kinds = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
        for code in range(sys.maxunicode + 1):
            kind = kinds.get(unicodedata.category(chr(code))[0])
            if kind is not None:
                self._classes[code] = kind
        self._classes[[9, 10, 11, 12, 13, 0x85]] = _SPACE
        self._up = np.cumprod(np.r_[np.uint64(1), np.full(2 * _PART, _STEP)], dtype=np.uint64)
        self._down = np.cumprod(np.r_[np.uint64(1), np.full(2 * _PART, _BACK)], dtype=np.uint64)
        words = []
        for token in ranks:
            try:
                words.append((token.decode("utf-8"), ranks[token]))
            except UnicodeDecodeError:
                continue  # no whole pre-token can equal it
        hashes = np.array([self._hashes(_codes(x), np.array([0]), np.array([len(x)]))[0] for x, _ in words])
        self._whole = PerfectHash(hashes)
        self._whole_ids = np.zeros(len(words), dtype=np.uint32)
        self._whole_ids[self._whole.find(hashes)] = [x for _, x in words]
        self._merged: dict[int, tuple[int, ...]] = {}
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        sizes[list(ranks.values())] = list(map(len, ranks))
        self._sizes, self._starts = sizes, np.cumsum(sizes) - sizes
        self._bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), dtype=np.uint8)

    def _hashes(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of runs of characters: differences of a running polynomial, moved to power 0."""
        if len(codes) >= len(self._up):
            self._up = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), _STEP)], dtype=np.uint64)
            self._down = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), _BACK)], dtype=np.uint64)
        values = codes.astype(np.uint64) + np.uint64(0x1234567)
        values *= values * np.uint64(0x2545F4914F6CDD1D)
        total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(values * self._up[: len(codes)], out=total[1:])
        return (total[end] - total[start]) * self._down[start]

    def _pretokens(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where pre-tokens start. ``first`` has the start of each text in ``codes``."""
        n = len(codes)
        kind = self._classes[codes]
        blank = kind == _SPACE
        fresh = np.zeros(n + 1, dtype=bool)  # first character of a text
        fresh[first] = fresh[n] = True
        before = np.r_[True, blank[:-1]]
        starts = fresh[:-1].copy()
        starts[1:] |= kind[1:] != kind[:-1]
        # white space: its last character starts a pre-token if visible text follows, a blank together with it
        joins = ~blank & before & ~fresh[:-1]
        at = np.flatnonzero(joins)
        starts[at - 1] = True
        starts[at[codes[at - 1] == 32]] = False
        # 's 't 'm 'd 're 've 'll where no longer run of signs and no blank leads to the apostrophe
        at = np.flatnonzero((codes == 39) & starts[:n])
        if len(at):
            padded = np.r_[codes, np.zeros(2, codes.dtype)]
            end = np.r_[fresh, True, True]
            one, two = padded[at + 1], padded[at + 2]
            short = np.isin(one, [115, 116, 109, 100]) & ~end[at + 1]
            pairs = ((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)
            long = pairs & ~end[at + 1] & ~end[at + 2]
            size = np.where(short, 2, np.where(long, 3, 0))
            at, size = at[size > 0], size[size > 0]
            starts[at + 1] = False
            after = at + size
            starts[after[after < n]] = True
        return np.flatnonzero(starts)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Texts should together have a few hundred thousand characters at most."""
        sizes = np.array(list(map(len, texts)), dtype=np.int64)
        ends = np.cumsum(sizes)
        joined = "".join(texts)
        if not joined:
            return [np.zeros(0, np.uint32) for _ in texts]
        codes = _codes(joined)
        first = (ends - sizes)[sizes > 0]
        start = self._pretokens(codes, first)
        end = np.r_[start[1:], len(codes)]
        hashes = self._hashes(codes, start, end)
        number = self._whole.find(hashes)
        miss = np.flatnonzero(number < 0)
        lengths = np.ones(len(start), dtype=np.int64)
        where = number
        pool = self._whole_ids
        if len(miss):
            distinct, one, inverse = np.unique(hashes[miss], return_index=True, return_inverse=True)
            if len(self._merged) > _KNOWN:
                self._merged = {}
            known = self._merged
            keys = distinct.tolist()
            for k in [i for i, x in enumerate(keys) if x not in known]:
                i = miss[one[k]]
                known[keys[k]] = self._merge(joined[start[i] : end[i]].encode("utf-8"))
            merged = [known[x] for x in keys]
            counts = np.array(list(map(len, merged)), dtype=np.int64)
            places = np.cumsum(counts) - counts + len(pool)
            pool = np.concatenate([pool, np.fromiter((y for x in merged for y in x), np.uint32, int(counts.sum()))])
            lengths[miss] = counts[inverse]
            where[miss] = places[inverse]
        upto = np.cumsum(lengths)
        ids = pool[_ragged(where, lengths)]
        bounds = np.r_[0, upto][np.searchsorted(start, np.r_[ends - sizes, len(codes)])]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def _merge(self, word: bytes) -> tuple[int, ...]:
        """Merge neighbours of lowest rank, leftmost first, until none is in the vocabulary."""
        ranks, n = self.ranks, len(word)
        after = list(range(1, n + 1))  # start of the next piece; 0 for a piece merged away
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, a, c = heapq.heappop(heap)
            b = after[a]
            if not b or b >= n or after[b] != c:
                continue
            after[a], after[b] = c, 0
            if c < n:
                before[c] = a
                if (r := ranks.get(word[a : after[c]])) is not None:
                    heapq.heappush(heap, (r, a, after[c]))
            p = before[a]
            if p >= 0 and (r := ranks.get(word[p:c])) is not None:
                heapq.heappush(heap, (r, p, c))
        ids, a = [], 0
        while a < n:
            ids.append(ranks[word[a : after[a]]])
            a = after[a]
        return tuple(ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return self._bytes[_ragged(self._starts[ids], self._sizes[ids])].tobytes()


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each run, one run after the other."""
    upto = np.cumsum(lengths)
    return np.repeat(starts - upto + lengths, lengths) + np.arange(int(upto[-1]) if len(upto) else 0)


def text_parts(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Deal texts into lists of limited size that can be encoded one by one; long texts are cut at safe blanks.

    Yields the row numbers of the parts and the parts. A row's parts come in order; a null text counts as empty.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text, low = text or "", 0
        while True:
            cut = _CUT.search(text, low + _PART) if len(text) - low > _PART else None
            high = cut.start() if cut else len(text)
            rows.append(row)
            parts.append(text[low:high])
            size += high - low
            if size >= _PART:
                yield rows, parts
                rows, parts, size = [], [], 0
            if high == len(text):
                break
            low = high
    if rows:
        yield rows, parts


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Returns one row per document, repeated rows included: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes). Null texts count as
    empty: no tokens. Very long texts are worked through in parts, with the same ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(shared.value)
        for batch in batches:
            n = batch.num_rows
            count, ids_hash = [0] * n, [hashlib.sha256() for _ in range(n)]
            text_hash = [hashlib.sha256() for _ in range(n)]
            for rows, parts in text_parts(batch["text"].to_pylist()):
                for row, ids in zip(rows, bpe.encode(parts), strict=True):
                    count[row] += len(ids)
                    ids_hash[row].update(ids.astype("<u4").tobytes())
                    text_hash[row].update(bpe.decode(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(count, pa.int64()), pa.array([x.hexdigest() for x in ids_hash]),
                 pa.array([x.hexdigest() for x in text_hash])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


_WORKER: dict[str, object] = {}


def worker_bpe(ranks: dict[bytes, int]) -> ByteBpe:
    """The worker's encoder for a vocabulary, kept from task to task with the pre-tokens it has merged."""
    key = hashlib.sha256(repr(sorted(ranks.items(), key=lambda x: x[1])).encode()).hexdigest()
    if _WORKER.get("key") != key:
        _WORKER.update(key=key, bpe=ByteBpe(ranks))
    return _WORKER["bpe"]

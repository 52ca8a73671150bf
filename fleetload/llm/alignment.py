"""Alignment of two tokenizers: which of their tokens cover the same bytes, and which pairs do so most often.

Both tokenizers split a text at a blank between two visible characters, so each distinct word of a chunk of documents is
encoded and aligned once. The ends of its tokens, counted in bytes, are two rising lists. Where both have an end, a group
of tokens closes; every token of the one tokenizer is linked with every token of the other in its group.

How many documents link a pair of token ids is counted over all documents. A chunk adds up its own documents first, so
each distinct pair leaves it once; its count comes back to the chunk in the same way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetload.llm.byte_bpe import ranks_of_definition
from fleetload.llm.packing import fast_encoder
from fleetload.llm.tables import staged
from fleetload.session import ship_package

#: Bytes of text whose documents are counted together.
CHUNK_BYTES = 1 << 21
#: Words encoded, links listed and distinct words of documents expanded at a time.
SLICE, LINKS, WORDS = 20_000, 1 << 20, 1 << 18
#: Pairs of a chunk in a batch of rows.
PAIRS = 10_000
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Texts in which some blank is not between two visible characters.
_OTHER_BLANKS = r"^ | $| [\s\x{85}\x{1c}-\x{1f}\p{Z}]"


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The place in a rising list of the first value not below each of ``short``; the last value must reach them all.

    Each search begins at its own ``start``, doubles its steps until it has passed the value, and halves what lies
    between. All searches advance together.
    """
    low, high = start.copy(), start.copy()
    right = np.flatnonzero(long[start] < short)
    left = np.flatnonzero((long[start] >= short) & (start > 0))
    step = 1
    while len(right) or len(left):
        low[right] = high[right] + 1
        high[right] = np.minimum(high[right] + step, len(long) - 1)
        right = right[long[high[right]] < short[right]]
        low[left] = np.maximum(low[left] - step, 0)
        left = left[(long[low[left]] >= short[left]) & (low[left] > 0)]
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        below = long[middle] < short
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, words_a: np.ndarray, words_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising lists of byte ends that hold the same end.

    The shorter list is searched for in the longer. Word w has the ends from ``words_a[w]`` to ``words_a[w + 1]``, and
    so in the other list; a search begins where the word's share of the longer list suggests.
    """
    if len(a) > len(b):
        return common_ends(b, a, words_b, words_a)[::-1]
    if not len(a):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    start = np.minimum(np.interp(np.arange(len(a)), words_a, words_b).astype(np.int64), len(b) - 1)
    found = gallop(a, b, start)
    same = np.flatnonzero(b[found] == a)
    return same, found[same]


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start, and the end of the last."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run."""
    return np.arange(sizes.sum()) - np.repeat(_starts(sizes)[:-1], sizes)


def _packed(values: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed with all first bytes first: the high bytes of small ones then take no space."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


class Aligner:
    """Two tokenizers and the alignment of words under them."""

    def __init__(self, definition: str, model: bytes):
        self.encode = fast_encoder(definition).encode_ordinary
        ranks = ranks_of_definition(definition)
        self.size_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.size_a[rank] = len(token)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(n)]
        self.bytes_b = [bytes([int(x[1:-1], 16)]) if self.pieces.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(names)]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        width = len(str(max(len(self.size_a), n)))
        ids = np.arange(max(len(self.size_a), n))[:, None]
        powers = 10 ** np.arange(width - 1, -1, -1)
        self.digits = np.where((ids >= powers) | (powers == 1), ids // powers % 10 + 48, 0).astype(np.uint8)

    def _tokens(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Whether each word is sound, the numbers of its tokens, and all tokens of the sound ones."""
        whole = [" " + x for x in words]
        a, b = [self.encode(x) for x in whole], self.pieces.encode(words, num_threads=1)
        sound = [b"".join([self.bytes_b[i] for i in y]) == x.encode() for x, y in zip(whole, b, strict=True)]
        n_a, n_b = (np.array([len(x) * good for x, good in zip(side, sound, strict=True)], dtype=np.int64) for side in (a, b))
        flat = (np.fromiter(chain.from_iterable(compress(side, sound)), np.int64) for side in (a, b))
        return np.array(sound, dtype=bool), n_a, n_b, *flat

    def words(self, words: list[str]) -> dict:
        """Tokens, groups and links of each word, a blank before it included.

        ``sound`` is false for words that one of the tokenizers alters; they have no tokens. ``texts`` lists the ids of
        each group: ``a1,a2|b1;a3|b2,b3``. ``links`` are the distinct pairs of each word, ``pair`` their number among all
        pairs of these words, ``times`` how often the word has them; word w has those from ``first[w]`` to ``first[w + 1]``.
        """
        sound, n_a, n_b, a, b = (np.concatenate(x) for x in zip(*(
            self._tokens(words[low : low + SLICE]) for low in range(0, max(len(words), 1), SLICE)), strict=True))
        words_a, words_b = _starts(n_a), _starts(n_b)
        at_a, at_b = common_ends(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), words_a, words_b)
        in_a, in_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)  # tokens of each group
        groups = np.searchsorted(at_a, words_a)
        group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)
        first_b = _starts(in_b)

        width = self.digits.shape[1]
        signs = np.zeros((len(a) + len(b), width + 1), dtype=np.uint8)
        place_a, place_b = np.arange(len(a)) + first_b[group_a], np.arange(len(b)) + _starts(in_a)[group_b + 1]
        signs[place_a, :width], signs[place_b, :width] = self.digits[a], self.digits[b]
        signs[:, width] = ord(",")
        signs[place_a[at_a], width], signs[place_b[at_b], width] = ord("|"), ord(";")
        signs[place_b[words_b[1:][sound] - 1], width] = 0
        ends = _starts((signs != 0).sum(axis=1))[words_a + words_b].tolist()
        text = signs[signs != 0].tobytes()

        pairs, kinds = in_b[group_a], len(self.size_a) * len(self.size_b)
        word = np.repeat(np.arange(len(words)), n_a)
        found = []
        for some in np.split(np.arange(len(a)), np.searchsorted(np.cumsum(pairs), np.arange(LINKS, pairs.sum(), LINKS))):
            other = b[np.repeat(first_b[group_a[some]], pairs[some]) + _within(pairs[some])]
            found.append(np.unique(np.repeat(word[some] * kinds + a[some] * len(self.size_b), pairs[some]) + other, return_counts=True))
        links, where = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
        times = np.bincount(where, np.concatenate([n for _, n in found]), len(links)).astype(np.int64)
        keys, pair = np.unique(links % kinds, return_inverse=True)
        return {"sound": sound, "n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups), "texts": [text[x:y] for x, y in zip(ends[:-1], ends[1:], strict=True)],
                "keys": keys, "pair": pair, "times": times, "first": np.searchsorted(links, np.arange(len(words) + 1) * kinds)}


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the runs that start and end at these places."""
    return np.diff(_starts(values)[ends])


def aligned_chunk(aligner: Aligner, docs: pa.Table, with_groups: bool) -> dict:
    """Everything about the documents of a chunk but the counts over all documents.

    ``keys`` are its distinct pairs and ``held`` how many of its documents have them; the rest are the columns of one row.
    """
    texts = docs["text"].combine_chunks().cast(pa.large_string()).fill_null("")
    if pc.any(pc.match_substring_regex(texts, _OTHER_BLANKS)).as_py():
        lists = pa.array([_CUT.split(x) for x in texts.to_pylist()], pa.large_list(pa.large_string()))
    else:
        lists = pc.split_pattern(texts, " ").cast(pa.large_list(pa.large_string()))
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    found = aligner.words(words)
    whole = (_sums(~found["sound"][codes], ends) == 0) & (pc.binary_length(texts).to_numpy() > 0)
    kept = np.repeat(whole, np.diff(ends))
    codes, ends = codes[kept], _starts(np.where(whole, np.diff(ends), 0))
    digests, groups = [], [] if with_groups else None
    for low, high in zip(ends[:-1], ends[1:], strict=True):
        text = b";".join([found["texts"][x] for x in codes[low:high].tolist()])
        digests.append(hashlib.sha256(text).hexdigest() if text else "")
        if with_groups:
            groups.append(text.decode())
    del found["texts"]

    doc = np.repeat(np.arange(len(whole)), np.diff(ends))
    ordered = np.sort(doc * len(words) + codes)
    once = ordered[np.diff(ordered, prepend=-1) > 0]
    first, sizes, held = found["first"], np.diff(found["first"]), np.zeros(len(found["keys"]), dtype=np.int64)
    starts = np.searchsorted(once, np.arange(len(whole) + 1) * len(words))
    blocks = starts[np.r_[True, np.diff(starts[:-1] // WORDS) > 0, True]]  # of whole documents
    for some in (once[low:high] for low, high in zip(blocks[:-1], blocks[1:], strict=True)):
        n = sizes[some % len(words)]
        pair = found["pair"][np.repeat(first[some % len(words)], n) + _within(n)]
        held += np.bincount(np.unique(np.repeat(some // len(words), n) * len(held) + pair) % max(len(held), 1), minlength=len(held))
    return {
        "doc_id": docs["doc_id"].to_pylist(), "n_words": np.diff(ends).tolist(),
        **{x: _sums(found[x][codes], ends).tolist() for x in ("n_a", "n_b", "n_groups")},
        "n_links": _sums(_sums(found["times"], first)[codes], ends).tolist(),
        "groups_sha256": digests, "groups": groups,
        "words": _packed(np.diff(ordered - doc * len(words), prepend=0) % 2**32),
        "sizes": _packed(sizes), "pair": _packed(found["pair"]), "times": _packed(found["times"]),
        "keys": found["keys"], "held": held}


def chunk_rows(number: int, chunk: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A chunk from :func:`aligned_chunk` as one row for its documents, then one for each pair.

    Parquet files are written and read by thousands of rows at a time, so a row must not hold all pairs of a chunk, and
    the rows of several chunks must not follow each other closely.
    """
    keys, held = chunk["keys"], chunk["held"]
    yield pa.RecordBatch.from_pylist([chunk | {"chunk": number, "keys": None, "held": None}], schema)
    for low in range(0, len(keys), PAIRS):
        own = {"keys": pa.array(keys[low : low + PAIRS]), "held": pa.array(held[low : low + PAIRS])}
        n = len(own["keys"])
        own["chunk"] = pa.array(np.full(n, number))
        yield pa.RecordBatch.from_arrays([own[x.name] if x.name in own else pa.nulls(n, x.type) for x in schema], schema=schema)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of up to ``CHUNK_BYTES`` of text, or of one longer document."""
    held, size = [], 0
    for batch in batches:
        total = _starts(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
        at = 0
        while at < batch.num_rows:
            end = max(int(np.searchsorted(total, total[at] + CHUNK_BYTES - size, "right")) - 1, at + (not held))
            if end > at:
                held.append(batch.slice(at, end - at))
                size += total[end] - total[at]
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            at = end
    if held:
        yield pa.Table.from_batches(held)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_CHUNK = ("chunk long, doc_id array<long>, n_words array<long>, " + "".join(f"{x} array<long>, " for x in _COUNTS)
          + "groups_sha256 array<string>, groups array<string>, words binary, sizes binary, pair binary, times binary, "
            "keys long, held long")


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, with_groups: bool = False) -> DataFrame:
    """Align the tokens that two tokenizers make of each whole text, and score the links by how common they are.

    A is the byte-level BPE tokenizer of ``definition`` (JSON) on a blank and the text, B the sentencepiece ``model`` on
    the text, before which it puts a blank itself; neither adds special tokens or heeds their strings in a text. Null and
    empty texts, and texts that a tokenizer alters, have no tokens. Every row is a document, repeated rows included; other
    columns are ignored.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens in the same group),
    ``n_best`` (links whose pair of ids no other pair with that A id exceeds in its number of documents), ``count_sum``
    (these numbers, summed over the links) and ``groups_sha256``, the digest of the ids by group, written as
    ``a1,a2|b1;a3|b2,b3``. ``with_groups`` adds that text as ``groups``. Without tokens both are empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((definition, model))
    fields = [x.split()[0] for x in _CHUNK.split(", ")]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for number, chunk in enumerate(_chunks(batches)):
            aligner = aligner or Aligner(*shared.value)
            yield from chunk_rows((TaskContext.get().partitionId() << 32) + number, aligned_chunk(aligner, chunk, with_groups), schema)

    listed, text = pa.list_(pa.int64()), pa.list_(pa.string())
    kinds = {**dict.fromkeys(("chunk", "keys", "held"), pa.int64()), "groups_sha256": text, "groups": text, **dict.fromkeys(("words", "sizes", "pair", "times"), pa.binary())}
    schema = pa.schema([(x, kinds.get(x, listed)) for x in fields])
    chunks = staged(docs.select("doc_id", "text").mapInArrow(align, _CHUNK), "aligned-chunks")

    asked = chunks.where("keys is not null").select("chunk", "keys", "held")
    totals = staged(asked.groupBy("keys").agg(F.sum("held").alias("n")), "pair-counts")
    other_ids = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    totals = totals.withColumn("a", F.expr(f"keys div {other_ids}"))
    highest = totals.groupBy("a").agg(F.max("n").alias("top"))  # at most a row for each id of the vocabulary
    totals = totals.join(F.broadcast(highest), "a").select("keys", "n", (F.col("n") == F.col("top")).alias("best"))
    answers = asked.select(F.col("chunk").alias("asker"), "keys").join(totals, "keys")

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        answers = answers.sort_by("keys")
        sizes, pair, times = (_unpacked(row[x]) for x in ("sizes", "pair", "times"))
        words, ends = np.cumsum(_unpacked(row["words"])) % 2**32, _starts(np.array(row["n_words"]))
        of_docs = {}
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            values = answers[column].cast(pa.int64()).to_numpy()
            of_docs[name] = _sums(_sums(times * values[pair], _starts(sizes))[words], ends)
        return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()), **{x: pa.array(row[x], pa.int64()) for x in _COUNTS},
                         **of_docs, "groups_sha256": pa.array(row["groups_sha256"], pa.string()),
                         **({"groups": pa.array(row["groups"], pa.string())} if with_groups else {})})

    return chunks.where("keys is null").drop("keys", "held").groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(
        score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
               + (", groups string" if with_groups else ""))

"""An interpolated word n-gram model, learned from a text collection and used to score it.

Every training token counts: words, word pairs and triples are all counted, however rare. Pairs and triples go by
hashes that grow with the collection; about one in 500,000 has the hash of another and shares its count. Their
maximum-likelihood estimates are mixed with the smoothed word frequency by weights that depend on how often the
context was seen. Expectation maximisation finds the weights on counts from which each document in turn is held out,
so that a pair that only one document uses earns no trust.

The counts grow with the collection, so no task holds them all. Documents are dealt into chunks, and each chunk asks
for the counts of its own distinct words, pairs and triples. The questions are dealt by key, in packed blocks, and a
frequent key is asked for once by each chunk, not once for each occurrence. Texts and blocks travel compressed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetload.llm.tables import sliced, staged
from fleetload.llm.words import column_words, mix
from fleetload.session import ship_package

#: Stands for the end of a text; as a context, for its beginning.
END = np.uint64(0x5E4D0F7E47000001)
#: Bytes of text in a chunk, and for each block of keys that is counted in one go.
CHUNK_BYTES = 6 << 20
BLOCK_BYTES = 1 << 22
#: Tokens whose counts are unpacked and scored at a time.
SCORED = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a pair's or triple's hash beyond those of the collection's size in bytes.
SPARE_BITS = 16
_STEPS = 4  # histogram steps for each doubling of an estimate


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a text column with an end after each text, and where each row starts."""
    words, at = column_words(column)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed with all first bytes first: the high bytes of small values then take no space."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _by_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SCORED`` tokens, or of one longer text."""
    for batch in batches:
        for low, high in _blocks(np.r_[0, np.cumsum(batch["n_tokens"].to_numpy())]):
            yield batch.slice(low, high - low)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and the number of each value among them; takes half the memory of ``np.unique``."""
    order = np.argsort(values)
    values = values[order]
    new = np.r_[True, values[1:] != values[:-1]][: len(values)]
    number = np.empty(len(values), dtype=np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], number


def _blocks(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last text of blocks of about ``SCORED`` tokens, or of one longer text; texts start at ``at``."""
    cuts = np.flatnonzero(np.r_[True, np.diff(at[1:] // SCORED) > 0, True]) if len(at) > 1 else at[:0]
    yield from zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)


def _grams(texts: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct words of a chunk, its pairs and triples as hashes of so many bits, and where texts start.

    Before the last come the numbers of each token's word, pair and triple; those of pairs and triples follow the words'.
    """
    tokens, at = tokens_of(pa.array(map(zstandard.decompress, texts["packed"].to_pylist()), pa.large_binary()))
    one = np.r_[END, tokens[:-1]]  # the end of a text stands before the next
    two = np.r_[END, one[:-1]]
    two[at[:-1]] = 0  # no context beyond a text's beginning
    grams = np.empty((2, len(tokens)), dtype=np.uint64)
    for low in range(0, len(tokens), SCORED):
        some = slice(low, low + SCORED)
        grams[0, some] = mix(one[some] * _BASE + tokens[some])
        grams[1, some] = mix((two[some] * _BASE + one[some]) * _BASE + tokens[some])
    del one, two
    number = np.empty((3, len(tokens)), dtype=np.int32)
    words, number[0] = distinct(tokens)
    del tokens
    grams >>= np.uint64(64 - bits)
    grams, of_gram = distinct(grams.ravel())
    number[1:] = of_gram.reshape(2, -1)
    number[1:] += len(words)
    return words, grams, number, at


def _log_steps(values: np.ndarray) -> np.ndarray:
    """Positive estimates as steps of their logarithm from 1 to 1023, and 0 for none."""
    return np.where(values > 0, np.clip(np.round(_STEPS * np.log2(np.where(values > 0, values, 1))), -1000, 22) + 1001, 0).astype(np.int64)


def _features(word: np.ndarray, pair: np.ndarray, triple: np.ndarray,
              at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token its context's frequency class, and the pair's and triple's estimates over the word's count plus one.

    ``word``, ``pair`` and ``triple`` are the counts of those that end with the token; texts start at ``at``.
    Classes: 0 for an unseen context, then one for each doubling of the previous word's count, and from 64 on of the
    previous pair's count.
    """
    first, last = at[:-1], at[1:] - 1
    of_one, of_context = np.r_[0, word[:-1]], np.r_[0, pair[:-1]]
    of_one[first], of_context[first] = word[last], 0
    kind = np.where(of_context > 0, 64 + np.log2(np.maximum(of_context, 1)).astype(int),
                    np.where(of_one > 0, 1 + np.log2(np.maximum(of_one, 1)).astype(int), 0))
    two, three = pair / np.maximum(of_one, 1) / (word + 1.0), triple / np.maximum(of_context, 1) / (word + 1.0)
    return kind, two, np.where(of_context > 0, three, 0)


def mixture_weights(kind: np.ndarray, two: np.ndarray, three: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Expectation maximisation of the weights of word, pair and triple estimates for each context class.

    ``two`` and ``three`` are the estimates relative to the word's own probability, ``n`` how often they occurred.
    """
    weights = np.tile([1.0, 0.0, 0.0], (128, 1))
    for k in np.unique(kind[kind > 0]):
        own = kind == k
        parts = np.stack([np.ones(own.sum()), two[own], three[own]])
        w = np.array([0.5, 0.3, 0.2])
        for _ in range(rounds):
            share = w[:, None] * parts
            w = (share / share.sum(axis=0) * n[own]).sum(axis=1)
            w /= w.sum()
        w = np.maximum(w, [1e-3, 0, 0])  # any word can follow any other
        weights[k] = w / w.sum()
    return weights


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model learned from the documents that are not held out.

    Returns one row per document, repeated rows included: ``doc_id``, ``held_out`` (null counts as false),
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one word frequencies) and ``score`` (under the interpolated model). Null and empty texts
    are one end. Without any training document all tokens are unseen.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks, blocks = size // CHUNK_BYTES + 1, size // BLOCK_BYTES + 1
    word_blocks, bits = blocks // 8 + 1, min(64, SPARE_BITS + max(16, int(size).bit_length()))
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text",
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [zstandard.compress(x or b"", 6) for x in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["held_out"], batch["chunk"], pa.array(texts, pa.binary())],
                ["doc_id", "held_out", "chunk", "packed"])

    docs = docs.mapInArrow(pack, "doc_id long, held_out boolean, chunk long, packed binary")

    def block_of(keys: np.ndarray, width: int, n: int) -> np.ndarray:
        """Which of ``n`` equal ranges of all keys of ``width`` bits each key is in; rising, as keys are sorted."""
        return ((keys >> np.uint64(width - 32)) * np.uint64(n)) >> np.uint64(32)

    def ask(texts: pa.Table) -> pa.Table:
        """The distinct keys of a chunk and how often its training texts have them, a row for each block."""
        words, grams, number, at = _grams(texts, bits)
        keys = np.concatenate([words, grams])
        training = np.repeat(~texts["held_out"].to_numpy(), np.diff(at))
        n = sum(np.bincount(x[training], minlength=len(keys)) for x in number)
        block = np.concatenate([block_of(words, 64, word_blocks), block_of(grams, bits, blocks) + np.uint64(word_blocks)])
        cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        return pa.table({
            "chunk": pa.array([texts["chunk"][0].as_py()] * len(spans), pa.int64()),
            "block": pa.array(block[cuts[:-1]].astype(np.int64)),
            "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "n": pa.array([_packed(n[a:b]) for a, b in spans], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        """The counts over all chunks, in each chunk's order of keys; the first row has the block's sums of words."""
        keys = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in asked["keys"].to_pylist()]
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        keys, number = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.concatenate([_unpacked(x) for x in asked["n"].to_pylist()])
        total = np.bincount(number, n).astype(np.int64)
        words = total if asked["block"][0].as_py() < word_blocks else total[:0]
        rest = [0] * (asked.num_rows - 1)
        return pa.table({
            "chunk": asked["chunk"], "block": asked["block"],
            "total": pa.array([_packed(x) for x in np.split(total[number], cuts)], pa.binary()),
            "tokens": pa.array([int(words.sum()), *rest], pa.int64()),
            "vocabulary": pa.array([int((words > 0).sum()), *rest], pa.int64())})

    def count(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The counts of each text's tokens, and in a last row what the chunk adds to the corpus's sums.

        For the weights, each training token is judged by the counts of all other texts.
        """
        _, _, number, at = _grams(texts, bits)
        answers = answers.sort_by("block")
        totals = np.concatenate([_unpacked(x) for x in answers["total"].to_pylist()]).astype(np.int64)
        held_out, packed, events, n = texts["held_out"].to_numpy(), [], [], []
        for first, last in _blocks(at):
            own, ends = number[:, at[first] : at[last]].astype(np.int64), at[first : last + 1] - at[first]
            counts = totals[own]
            packed += [_packed(counts[:, low:high].ravel()) for low, high in zip(ends[:-1], ends[1:], strict=True)]
            own += np.repeat(np.arange(last - first), np.diff(ends)) * len(totals)
            for kind in (slice(0, 1), slice(1, 3)):  # words, then pairs and triples
                _, same, times = np.unique(own[kind], return_inverse=True, return_counts=True)
                counts[kind] -= times[same.reshape(-1, own.shape[1])]
            kind, two, three = _features(*np.maximum(counts, 0), ends)
            training = np.repeat(~held_out[first:last], np.diff(ends))
            seen = np.unique(((kind << 20) + (_log_steps(two) << 10) + _log_steps(three))[training], return_counts=True)
            events.append(seen[0])
            n.append(seen[1])
        events, same = np.unique(np.concatenate(events), return_inverse=True)
        n = np.bincount(same, np.concatenate(n), len(events)).astype(np.int64)
        none = pa.nulls(len(at) - 1, pa.list_(pa.int64()))
        last = [pa.array([x], pa.list_(pa.int64())) for x in (events, n)]
        sums = [pa.array([0] * (len(at) - 1) + [sum(answers[x].to_pylist())], pa.int64()) for x in ("tokens", "vocabulary")]
        return pa.table({
            "doc_id": pa.concat_arrays([texts["doc_id"].combine_chunks().cast(pa.int64()), pa.nulls(1, pa.int64())]),
            "held_out": pa.concat_arrays([texts["held_out"].combine_chunks(), pa.nulls(1, pa.bool_())]),
            "n_tokens": pa.array([*np.diff(at).tolist(), None], pa.int64()), "counts": pa.array([*packed, None], pa.binary()),
            "events": pa.concat_arrays([none, last[0]]), "n": pa.concat_arrays([none, last[1]]),
            "tokens": sums[0], "vocabulary": sums[1]})

    asked = docs.groupBy("chunk").applyInArrow(ask, "chunk long, block long, keys binary, n binary")
    answers = asked.groupBy("block").applyInArrow(
        answer, "chunk long, block long, total binary, tokens long, vocabulary long")
    counted = docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        count, "doc_id long, held_out boolean, n_tokens long, counts binary, "
               "events array<long>, n array<long>, tokens long, vocabulary long")
    counted = staged(counted, "token-counts", compression="zstd")

    sums = counted.where("events is not null")
    tokens, vocabulary = sums.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("tokens", "vocabulary")]).first()
    total = tokens + vocabulary + 1.0
    # one row for each context class and rounded estimates, whatever the corpus size
    seen = sums.select(F.explode(F.arrays_zip("events", "n")).alias("x")).groupBy("x.events").agg(F.sum("x.n").alias("n")).toArrow()
    key, n = seen["events"].to_numpy(), seen["n"].to_numpy()
    two, three = (np.where(x > 0, total * 2.0 ** ((x - 1001) / _STEPS), 0) for x in (key >> 10 & 1023, key & 1023))
    weights = mixture_weights(key >> 20, two, three, n)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_tokens(batches):
            at = np.r_[0, np.cumsum(batch["n_tokens"].to_numpy())]
            word, pair, triple = np.concatenate([_unpacked(x).reshape(3, -1) for x in batch["counts"].to_pylist()], axis=1).astype(np.int64)
            kind, two, three = _features(word, pair, triple, at)
            w = weights[kind]
            gain = np.log10(w[:, 0] + total * (w[:, 1] * two + w[:, 2] * three))
            known, base, gain = (np.add.reduceat(x, at[:-1]) for x in ((word > 0).astype(np.int64), np.log10((word + 1) / total), gain))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], batch["n_tokens"], pa.array(known),
                 pa.array(np.full(len(known), tokens)), pa.array(base), pa.array(base + gain)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.where("events is null").select("doc_id", "held_out", "n_tokens", "counts").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")

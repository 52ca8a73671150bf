"""Passages that documents repeat from earlier documents, exactly or with small edits.

Every text leaves seeds: word runs chosen by their hash, so that equal passages leave equal seeds. A seed carries
the words around it as one-byte codes. All occurrences of a seed are compared with its first one in the
collection only, so a passage in a thousand documents gives a thousand matches, not a million. Matches that keep
their order in both documents are chained, and the codes around a chain's ends are aligned to find where the passage
starts and ends; in one of 256 cases a code takes a differing word for an equal one there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetload.llm.tables import sliced, staged, whole_groups
from fleetload.llm.words import column_words, run_hashes
from fleetload.session import ship_package

_WORD = re.compile(r"[^ \t\n\v\f\r]+")


def choose_seeds(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each window of runs: equal passages choose equal seeds inside."""
    if len(runs) <= window:
        return np.array([int(np.argmin(runs))]) if len(runs) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, window)
    return np.unique(np.arange(len(views)) + views.argmin(axis=1))


class FenwickMax:
    """Best score, and whose it is, over all places up to a given one."""

    def __init__(self, n: int):
        self.best: list[tuple[float, int]] = [(float("-inf"), -1)] * (n + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def upto(self, place: int) -> tuple[float, int]:
        found = (float("-inf"), -1)
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chain_matches(at: list[int], ref: list[int], weight: int, gap_cost: float) -> list[list[int]]:
    """Cut matches into chains whose positions rise in both texts.

    ``at`` is sorted. A link costs ``gap_cost`` for each word it skips in either text, so a match prefers the
    nearest earlier one and starts a chain of its own where a link costs more than it brings. The best earlier
    match comes from a Fenwick tree over the positions in the other text. Chains are lists of match numbers.
    """
    places = sorted(set(ref))
    tree = FenwickMax(len(places))
    score, link = [0.0] * len(at), [-1] * len(at)
    i = 0
    while i < len(at):
        j = i
        while j < len(at) and at[j] == at[i]:
            value, k = tree.upto(bisect_left(places, ref[j]))
            gain = value - gap_cost * (at[j] + ref[j])
            score[j], link[j] = (weight + gain, k) if gain > 0 else (float(weight), -1)
            j += 1
        for k in range(i, j):
            tree.put(bisect_left(places, ref[k]) + 1, (score[k] + gap_cost * (at[k] + ref[k]), k))
        i = j
    chains, taken = [], [False] * len(at)
    for i in sorted(range(len(at)), key=lambda k: -score[k]):
        chain = []
        while i >= 0 and not taken[i]:
            taken[i] = True
            chain.append(i)
            i = link[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def aligned_length(one: np.ndarray, other: np.ndarray, slack: int = 3) -> int:
    """How many leading words of ``one`` align with ``other``, allowing single edits followed by agreement."""
    i = j = good = 0
    while i < len(one) and j < len(other):
        if one[i] == other[j]:
            i, j = i + 1, j + 1
            good = i
            continue
        for a, b in ((1, 1), (1, 0), (0, 1), (2, 2)):
            x, y = one[i + a : i + a + slack], other[j + b : j + b + slack]
            if len(x) == slack and np.array_equal(x, y):
                i, j = i + a, j + b
                break
        else:
            break
    return good


_PLACE = ["doc_id", "at", "before", "after"]
_REF = [f"ref_{x}" for x in _PLACE]


def matched_with_first(found: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Match occurrences, sorted by seed, document and position, with the first of their seed in another document.

    Also tells which occurrences are in the first document of their seed.
    """
    seed, doc = found["seed"].to_numpy(), found["doc_id"].to_numpy()
    first = np.maximum.accumulate(np.where(np.r_[True, seed[1:] != seed[:-1]], np.arange(len(seed)), 0))
    in_first = doc == doc[first]
    later = np.flatnonzero(~in_first)
    one, ref = found.take(pa.array(later)), found.take(pa.array(first[later]))
    return pa.RecordBatch.from_arrays([*one.columns[1:], *ref.columns[1:]], [*_PLACE, *_REF]), in_first


def repeated_passages(docs: DataFrame, least_words: int = 50, k: int = 6, window: int = 16,
                      gap_cost: float = 0.05) -> DataFrame:
    """Find passages of at least ``least_words`` words that an earlier document, by ``doc_id``, has as well.

    Runs of ``k`` words are seeds where their hash is the smallest of ``window`` neighbours, so an equal passage
    of ``k + window - 1`` words always has one. Returns ``doc_id``, ``start_word``, ``end_word`` (the word after
    the last) and ``first_doc_id``, an earlier document with the passage or its largest part. Spans of a document
    do not overlap. Repeats inside one document do not count. Rows with the same ``doc_id`` are one document if
    their texts are equal; rows without ``doc_id``, null texts and short texts have no passages.
    """
    ship_package(docs.sparkSession)

    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words, at = column_words(batch["text"])
            codes = (words >> np.uint64(56)).astype(np.uint8)
            columns: list[list] = [[], [], [], [], []]
            for doc_id, low, high in zip(batch["doc_id"].to_pylist(), at[:-1], at[1:], strict=True):
                runs = run_hashes(words[low:high], k)
                if not len(runs) or high - low < least_words:
                    continue
                chosen = choose_seeds(runs, window)
                own = codes[low:high]
                columns[0].append(runs[chosen].view(np.int64))
                columns[1].append(np.full(len(chosen), doc_id))
                columns[2].append(chosen)
                columns[3] += [own[max(0, x - window) : x].tobytes() for x in chosen.tolist()]
                columns[4] += [own[x + k : x + k + window].tobytes() for x in chosen.tolist()]
            if columns[0]:
                found = pa.RecordBatch.from_arrays(
                    [*[pa.array(np.concatenate(x)) for x in columns[:3]], *[pa.array(x, pa.binary()) for x in columns[3:]]],
                    ["seed", *_PLACE])
                found = found.take(pa.array(np.lexsort([found[x].to_numpy() for x in ("at", "doc_id", "seed")])))
                matched, first = matched_with_first(found)
                rest = found.filter(pa.array(first))
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, *[pa.nulls(rest.num_rows, x.type) for x in rest.columns[1:]]], ["seed", *_PLACE, *_REF])
                # matched ones only pass through; their key spreads them
                yield pa.RecordBatch.from_arrays([matched["at"], *matched.columns], ["seed", *_PLACE, *_REF])

    place, ref = (f"{p}doc_id long, {p}at long, {p}before binary, {p}after binary" for p in ("", "ref_"))
    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(seeds, f"seed long, {place}, {ref}")
    found = found.repartition(F.col("seed"), F.when(F.col("ref_at").isNotNull(), F.col("doc_id")))
    found = found.sortWithinPartitions("seed", "doc_id", "at")

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Match each later document's occurrences of a seed with the first; of sorted rows only that is held."""
        held: pa.RecordBatch | None = None
        for batch in batches:
            done = batch["ref_at"].is_valid()
            yield batch.filter(done).select([*_PLACE, *_REF])
            batch = batch.filter(pc.invert(done)).select(["seed", *_PLACE])
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.concat_batches([held, batch])
            yield matched_with_first(batch)[0]
            seed = batch["seed"].to_numpy()
            held = batch.slice(int(np.searchsorted(seed, seed[-1])), 1)

    matches = found.mapInArrow(match, f"{place}, {ref}")

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "doc_id"):
            doc, at, ref_doc, ref = (table[x].to_numpy() for x in ("doc_id", "at", "ref_doc_id", "ref_at"))
            texts = [table[x].combine_chunks() for x in ("before", "ref_before", "after", "ref_after")]
            code = lambda column, i: np.frombuffer(texts[column][i].as_py(), dtype=np.uint8)
            new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (ref_doc[1:] != ref_doc[:-1])])
            spans: dict[int, list[tuple[int, int, int]]] = {}
            for low, high in zip(new, np.r_[new[1:], len(doc)], strict=True):
                for chain in chain_matches(at[low:high].tolist(), ref[low:high].tolist(), k, gap_cost):
                    a, z = low + chain[0], low + chain[-1]
                    start = at[a] - aligned_length(code(0, a)[::-1], code(1, a)[::-1])
                    end = at[z] + k + aligned_length(code(2, z), code(3, z))
                    spans.setdefault(int(doc[low]), []).append((int(start), int(end), int(ref_doc[low])))
            rows = [(d, *x) for d, own in spans.items() for x in join_spans(own, k) if x[1] - x[0] >= least_words]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "start_word", "end_word", "first_doc_id"), x, strict=True)) for x in rows], _SPANS)

    matches = matches.repartition("doc_id").sortWithinPartitions("doc_id", "ref_doc_id", "at", "ref_at")
    return matches.mapInArrow(passages, "doc_id long, start_word long, end_word long, first_doc_id long")


_SPANS = pa.schema([(x, pa.int64()) for x in ("doc_id", "start_word", "end_word", "first_doc_id")])


def join_spans(spans: list[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Unite spans that overlap or nearly touch; the longest one names the source.

    A passage can have its parts' first occurrences in several documents, and is still one passage.
    """
    joined: list[tuple[int, int, int]] = []
    longest = 0
    for start, end, source in sorted(spans):
        if joined and start <= joined[-1][1] + gap:
            low, high, name = joined[-1]
            if end - start > longest:
                longest, name = end - start, source
            joined[-1] = (low, max(high, end), name)
        else:
            joined.append((start, end, source))
            longest = end - start
    return joined


def without_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Cut the spans found by :func:`repeated_passages` out of the texts; the first occurrence stays.

    All columns of ``docs`` return; ``n_chars``, where there is one, is the new length. A document that consists
    of repeated passages alone keeps an empty text.
    """
    by_doc = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias("_cuts"))
    by_doc = staged(by_doc.withColumnRenamed("doc_id", "_doc_id"), "passages")

    def cut(text: str | None, cuts: list | None) -> str | None:
        if text is None or not cuts:
            return text
        edges = [m.span() for m in _WORD.finditer(text)]
        kept, low = [], 0
        for start, end in cuts:
            if end <= len(edges):
                kept.append(text[low : edges[start][0]])
                low = edges[end - 1][1]
        return "".join([*kept, text[low:]])

    # Spark repeats a deterministic function for each use of its result, later filters included
    cut_once = F.udf(cut, "string").asNondeterministic()
    joined = docs.join(by_doc, docs["doc_id"] == by_doc["_doc_id"], "left")
    joined = joined.select("*", cut_once(F.when(F.col("_cuts").isNotNull(), docs["text"]), "_cuts").alias("_cut_text"))
    text = F.when(F.col("_cuts").isNull(), docs["text"]).otherwise(F.col("_cut_text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(F.length(text).cast(kind))
    return joined.select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])

"""Groups of documents whose word runs overlap, found with an exact join in Jaccard space.

The Jaccard distance of two sets is a metric, so a document's distance to a pivot tells which others can be near it.
But documents without common word runs all lie at distance 1 from each other, and no pivot among them tells anything.
The join therefore works from the outside in:

1. Each set is cut into so many parts, by hash, that two linked sets must agree in a third of them. Each set can
   then do without its most common parts, such as those from a notice that many documents carry, and linked sets
   still have one in common. Documents that share a part are one region; one of them is its pivot.
2. A region beyond a size limit is cut into rings by the distance to its pivot. By the triangle inequality, linked
   documents lie in the same or in neighbouring rings. The innermost ring is what the pivot itself links to, so its
   documents need not meet each other. Other rings are dealt into slices, and slices meet in pairs.
3. Sets that meet are compared exactly. Connected components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetload.llm.components import connected_components
from fleetload.llm.tables import sliced, staged, whole_groups
from fleetload.llm.words import column_words, mix, shingles
from fleetload.operators.joins import checked_broadcast
from fleetload.session import ship_package

#: Sets of a region, or of a slice, that are compared in one go.
REGION_LIMIT = 512


def set_keys(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Small batches of the rows with the shingle sets of their texts and a 64-bit key of each set."""
    for batch in sliced(batches):
        words, at = column_words(batch["text"])
        sets = [shingles(words[a:b], k) for a, b in zip(at[:-1], at[1:], strict=True)]
        keys = np.array([mix(x).sum(dtype=np.uint64) if len(x) else 0 for x in sets], dtype=np.uint64)
        yield batch, sets, keys.view(np.int64)


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First sizes of classes such that sets linked to a set of one class are in the same or the next class."""
    bounds = [1, 2]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, (bounds[-1] - 1) * 100 // percent + 1))
    return np.array(bounds)


def set_parts(one: np.ndarray, percent: int, bounds: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Cut a set into parts: for each size class, hashes of the parts, the class, and how many parts can go.

    If the smaller of two linked sets has at most s elements, at most d = s * (100 - percent) / percent elements
    lie in only one of them. Of n parts, n - d are then the same in both. In any order of all parts that holds for
    all sets, the first d + 1 parts of either set have one in common, so the other n - d - 1 can go.

    The class of the smaller set decides how many parts there are, so each set is cut for its own class and, as the
    larger one, for the class below. Empty parts come last in the order; they are left out where they can go, and
    have negative hashes where they cannot.
    """
    found = []
    own = int(np.searchsorted(bounds, len(one), side="right")) - 1
    mixed = mix(one)
    for c in (own, own - 1) if own else (own,):
        differ = (int(bounds[c + 1]) - 1) * (100 - percent) // percent
        parts = differ + 2 + differ // 2
        part = ((one >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # rising, as the set is sorted
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        label = np.uint64(c << 32)
        hashes = mix(np.add.reduceat(mixed, first) + mix(part[first] + label)) >> np.uint64(1)
        if len(first) <= differ:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
            hashes = np.concatenate([hashes, mix(mix(empty + label)) | np.uint64(1 << 63)])
        found.append((hashes.view(np.int64), c, len(hashes) - differ - 1))
    return found


def region_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group, when sets with enough overlap are linked."""
    n = len(sets)
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(n), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.r_[True, values[1:] != values[:-1]]) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    common = np.zeros((n, n), dtype=np.float32)
    low = 0
    while low < len(column):  # blocks of shared values, as a matrix of sets and values
        high = int(np.searchsorted(column, column[low] + 4096))
        block = np.zeros((n, int(column[high - 1] - column[low]) + 1), dtype=np.float32)
        block[owner[low:high], column[low:high] - column[low]] = 1
        common += block @ block.T
        low = high
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common.astype(np.float64) >= percent * union
    np.fill_diagonal(linked, True)
    group = np.arange(n)
    for i in range(n):
        near = np.flatnonzero(linked[i, : i + 1])
        labels = np.unique(group[near])
        if len(labels) > 1:
            group[np.isin(group, labels)] = labels[0]
    return group


def row_key(docs: DataFrame) -> Column:
    """A hash of ``doc_id`` and ``text`` that tells rows apart where ids recur with other texts."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by enough common word runs.

    Two documents link when their sets of runs of ``words`` words share at least ``percent`` hundredths of their
    union. Texts with fewer words have one run, the whole text. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group. Null and blank texts have no runs
    and are groups of their own. Rows without ``doc_id`` can link others.

    Where ids recur with other texts, ``row_key``, the :func:`row_key` of the row, and ``group_key`` tell rows and
    groups apart. The latter is null for texts without runs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    named = docs.select("doc_id", "text", row_key(docs).alias("row_key"))

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets, key in set_keys(batches, words):
            sizes = np.array(list(map(len, sets)), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["row_key"], pa.array(sizes), pa.array(key)],
                ["doc_id", "row_key", "n_shingles", "node"])

    nodes = staged(named.mapInArrow(keys, "doc_id long, row_key long, n_shingles long, node long"), "shingle-sets")

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, seen = size_classes(percent, 1 << 40), np.zeros(0, np.int64)
        for _, sets, key in set_keys(batches, words):
            _, fresh = np.unique(key, return_index=True)
            fresh = [i for i in fresh[~np.isin(key[fresh], seen)] if len(sets[i])]
            seen = np.concatenate([seen, key[fresh]])
            found = [(key[i], *x) for i in fresh for x in set_parts(sets[i], percent, bounds)]
            if found:
                node, hashes, cut, spare = zip(*found, strict=True)
                sizes = list(map(len, hashes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes)),
                     *[pa.array(np.repeat(np.array(x, dtype=np.int64), sizes)) for x in (node, cut, spare)]],
                    ["part", "node", "cut", "spare"])

    # parts that several sets have; the same sets often share many, and one name for these is enough. Empty parts come
    # first in the order, so they take their places even where no other set has them
    same = Window.partitionBy("part")
    shared = (
        texts.mapInArrow(parts, "part long, node long, cut long, spare long")
        .withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same),
                      "n": F.count(F.lit(1)).over(same)})
        .where("low < high or part < 0")
        .select("node", "cut", "spare", "part", (F.col("low") < F.col("high")).alias("met"), F.xxhash64("low", "high", "n").alias("sharers"),
                F.when(F.col("part") < 0, F.lit(2**62)).otherwise(F.col("n")).alias("n"))
    )
    common_first = Window.partitionBy("node", "cut").orderBy(F.desc("n"), F.desc("part"))
    kept = shared.withColumn("place", F.dense_rank().over(common_first)).where("place > spare and met")
    regions = staged(connected_components(kept.select(F.col("sharers").alias("a"), F.col("node").alias("b"))), "regions")

    # one document stands for each set of a region
    members = (
        nodes.join(regions, nodes.node == regions.id).groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("component").alias("region"))
    )
    members = staged(members, "region-members")
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("pivot"))
    members = members.join(sizes.where("n > 1"), "region").select("doc_id", "node", "n", F.col("pivot").alias("region"))
    members = checked_broadcast(staged(members, "region-pivots"))  # its size is known now, and texts can mostly stay in place

    def read_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets, key in set_keys(batches, words):
            # a repeated doc_id can bring a text of another set
            for i in np.flatnonzero(key == batch["node"].to_numpy()):
                yield pa.RecordBatch.from_arrays(
                    [*[batch[x].slice(i, 1) for x in ("region", "n", "node")], pa.array([sets[i].view(np.int64)])],
                    ["region", "n", "node", "shingles"])

    sets = texts.join(members, "doc_id").select("region", "n", "node", "text").mapInArrow(
        read_sets, "region long, n long, node long, shingles array<long>")

    def unnamed_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, key in set_keys(batches, words):
            for i in np.unique(key, return_index=True)[1]:
                yield pa.RecordBatch.from_arrays([pa.array(key[i : i + 1]), pa.array([sets[i].view(np.int64)])], ["node", "shingles"])

    # sets that only rows without doc_id have are found by their key
    unnamed = texts.where("doc_id is null").mapInArrow(unnamed_sets, "node long, shingles array<long>")
    unnamed = unnamed.join(members.where("doc_id is null"), "node").select("region", "n", "node", "shingles")
    sets = sets.unionByName(unnamed)
    sets = staged(sets, "region-sets")  # a repeated row brings its set again, which links to itself only
    links = _links(sets, percent)
    groups = connected_components(links)

    ids = nodes.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    ids = ids.join(groups, ids.node == groups.id, "left").withColumn("component", F.coalesce("component", "node"))
    ids = staged(ids.select("node", "doc_id", "component"), "set-groups")
    least = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = staged(ids.join(least, "component").select("node", "component_id", "component"), "set-components")
    return nodes.join(ids, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "row_key", F.col("component").alias("group_key"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each region: those of a group hang on one of them."""
    meeting = sets.where(F.col("n") <= REGION_LIMIT).select(F.col("region").alias("meeting"), "node", "shingles")

    # larger regions: rings around the pivot, whose set gives the region its name
    sets = sets.where(F.col("n") > REGION_LIMIT)
    pivots = sets.where("node = region").groupBy("region").agg(F.first("shingles").alias("pivot"))
    common = F.size(F.array_intersect("shingles", "pivot"))
    distance = 1 - common / (F.size("shingles") + F.size("pivot") - common)
    width = (100 - percent) / 100 + 1e-9
    linked = 100 * common >= percent * (F.size("shingles") + F.size("pivot") - common)
    ring = F.when(linked, F.lit(0)).otherwise(F.greatest(F.floor(distance / width), F.lit(1)))
    placed = sets.join(pivots, "region").select("region", "node", ring.cast("long").alias("ring")).distinct()
    placed = staged(placed, "rings")
    inner = placed.where("ring = 0 and node != region").select(F.col("region").alias("a"), F.col("node").alias("b"))
    rings = placed.groupBy("region", "ring").agg(F.ceil(F.count(F.lit(1)) / REGION_LIMIT).alias("slices"))
    order = Window.partitionBy("region").orderBy("ring")
    near = [F.when(F.lag("ring").over(order) == F.col("ring") - 1, F.lag("slices").over(order)),
            F.when(F.lead("ring").over(order) == F.col("ring") + 1, F.lead("slices").over(order))]
    rings = rings.select("region", "ring", "slices", near[0].alias("below"), near[1].alias("above"))
    placed = placed.join(rings, ["region", "ring"]).withColumn(
        "place", F.shiftleft("ring", 40) + F.pmod(F.xxhash64("node"), "slices"))

    def partners(count: str, step: int) -> Column:
        """Names of the meetings of this slice with each slice of one ring, the same from either side."""
        first = F.shiftleft(F.col("ring") + step, 40)
        places = F.when(F.col(count) > 0, F.sequence(first, first + F.col(count) - 1))
        return F.transform(places, lambda x: F.xxhash64("region", F.least("place", x), F.greatest("place", x)))

    empty = F.array().cast("array<long>")
    own = F.when(F.col("ring") > 0, partners("slices", 0))
    meetings = F.concat(*[F.coalesce(x, empty) for x in (own, partners("below", -1), partners("above", 1))])
    placed = placed.select("node", F.explode(meetings).alias("meeting"))
    meeting = meeting.union(sets.join(placed, "node").select("meeting", "node", "shingles"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meeting"):
            key, node = (table[x].to_numpy() for x in ("meeting", "node"))
            bounds = np.r_[np.flatnonzero(np.r_[True, key[1:] != key[:-1]]), len(key)]
            shingle = table["shingles"].combine_chunks()
            at, values = shingle.offsets.to_numpy(), shingle.values.to_numpy()
            a, b = [], []
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                one = node[low:high]
                root = region_links([values[at[i] : at[i + 1]] for i in range(low, high)], percent)
                hung = root != np.arange(len(root))
                a.append(one[root[hung]])
                b.append(one[hung])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    links = meeting.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long")
    return links.union(inner)

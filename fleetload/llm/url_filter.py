"""Which web addresses to accept: by rules on host and path where one fits, else by what their characters resemble.

Two character models are learned from the addresses that the rules decide, one from the accepted and one from the
rejected ones. Each is a variable-order Markov model: a character's probability comes from the longest context of up to
three characters, mixed with shorter ones in so far as few examples of the longer have been seen. An address without a
rule is judged by the difference of its log-likelihoods under the two models, divided by its length. The least difference
that counts as accepted is calibrated on a fifth of the decided addresses, which the models have not seen.

Characters fall into 32 classes, so a model is a table of 32**4 counts, whatever the number of addresses. Every address
counts, and only these tables leave the executors.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetload.session import ship_package

#: Class of each byte: 0 edge of an address, 1 to 26 letters, 27 digits, 28 to 30 these marks, 31 all others.
_CLASS = np.full(256, 31, dtype=np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[48:58] = 27
_CLASS[[ord(x) for x in "/.-"]] = 28, 29, 30
CLASSES, CONTEXT = 32, 3
#: Steps in which differences are counted for calibration, and the largest difference told apart.
_STEPS, _LARGEST = 256, 20


def address_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the runs of four character classes that end at each character and at the end of each address.

    Row i has ``runs[starts[i]:starts[i + 1]]``, at least one. Nulls are empty addresses.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets - offsets[0] + np.arange(n + 1)
    row = np.repeat(np.arange(n), np.diff(offsets))
    signs = np.zeros(len(data) + n * (CONTEXT + 1) + CONTEXT, dtype=np.int32)
    signs[np.arange(len(data)) + row * (CONTEXT + 1) + CONTEXT] = _CLASS[data]
    last = np.arange(starts[-1]) + CONTEXT * (np.repeat(np.arange(n), np.diff(starts)) + 1)
    runs = signs[last].copy()
    for back in range(1, CONTEXT + 1):
        runs += signs[last - back] << 5 * back
    return runs, starts


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last character of each run, given the ones before it.

    From no context to the longest, each estimate takes over from the shorter one with a weight of its context's
    count against the number of different characters that followed it. A context never seen leaves the shorter estimate.
    """
    p = np.full((1, CLASSES), 1 / CLASSES)
    for known in range(CONTEXT + 1):
        own = counts.reshape(-1, CLASSES**known, CLASSES).sum(axis=0)
        total, kinds = own.sum(axis=1, keepdims=True), (own > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(p, (CLASSES if known else 1, 1))  # contexts that differ in their first character only
        p = np.where(total > 0, (own + kinds * shorter) / np.maximum(total + kinds, 1), shorter)
    return np.log(p).ravel()


def calibrated_limit(steps: np.ndarray, accepted: np.ndarray, rejected: np.ndarray) -> float:
    """The least difference to accept that tells most of both kinds apart, each kind with the same weight.

    ``steps`` are rounded differences with the numbers of addresses of each kind. The limit lies midway between two
    neighbouring differences; of equally good places the widest gap is taken. Without addresses of both kinds it is 0.
    """
    if not accepted.sum() or not rejected.sum():
        return 0.0
    order = np.argsort(steps)
    steps, accepted, rejected = steps[order], accepted[order], rejected[order]
    right = (1 - np.r_[0, np.cumsum(accepted)] / accepted.sum()) + np.r_[0, np.cumsum(rejected)] / rejected.sum()
    below, above = np.r_[steps[0] - 1, steps], np.r_[steps, steps[-1] + 1]
    best = np.flatnonzero(right > right.max() - 1e-12)
    best = best[np.argmax((above - below)[best])]
    return float(below[best] + above[best]) / 2 / _STEPS


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules, written as host and path, that fits an address; null if none does.

    A rule fits its host and all hosts below it, if the path starts with the rule's path. Of rules of equal length the
    one with the longer host wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda x: (len(x), len(x.partition("/")[0]), x)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name.lower()) | host.endswith("." + name.lower())) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_addresses(pages: DataFrame, rules: dict[str, bool]) -> DataFrame:
    """Accept or reject every address: ``allow`` or ``block`` by the longest fitting rule, else by its characters.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored, repeated rows are kept. ``rules`` tell for a host
    and path, such as ``example.com/en/``, whether to allow it. ``host`` is what follows the first ``://`` up to a slash,
    question mark, number sign or the end, with A to Z in lower case, and ``path`` the rest up to a question mark, number
    sign or the end. A null address, or one without ``://``, has neither; its characters are judged all the same, those of
    a null being none. If the rules don't decide addresses of both kinds, all others are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``difference``, the
    length-normalised log-likelihood difference less the calibrated limit: from 0 on, the characters speak for acceptance.
    """
    spark = pages.sparkSession
    ship_package(spark)
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id", F.translate(F.regexp_extract(address, parts, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(address, parts, 2).alias("path"), F.regexp_replace(address, r"(?s)\A.*?://", "").alias("address"))
    allowed = [x for x, allow in rules.items() if allow]
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    decided = rows.where("rule is not null").select(
        "address", F.col("rule").isin(allowed).alias("accepted"), (F.pmod(F.xxhash64("address"), F.lit(5)) == 0).alias("held_out"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each run of characters occurs in the accepted and the rejected addresses of a task."""
        counts = np.zeros((2, CLASSES ** (CONTEXT + 1)), dtype=np.int64)
        for batch in batches:
            runs, starts = address_runs(batch["address"])
            kind = np.repeat(batch["accepted"].to_numpy(zero_copy_only=False), np.diff(starts))
            for k in (0, 1):
                counts[k] += np.bincount(runs[kind == k], minlength=counts.shape[1])
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, counts[1, seen], counts[0, seen])],
                                         ["run", "accepted", "rejected"])

    shape = "run long, accepted long, rejected long"
    # at most 32**4 rows reach the driver
    found = decided.where("not held_out").mapInArrow(count, shape).groupBy("run").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).toArrow()
    tables = np.zeros((2, CLASSES ** (CONTEXT + 1)), dtype=np.int64)
    for k, name in enumerate(("rejected", "accepted")):
        tables[k, found["run"].to_numpy()] = found[name].to_numpy()
    both = tables.any(axis=1).all()
    gain = log_probabilities(tables[1]) - log_probabilities(tables[0]) if both else np.zeros(tables.shape[1])
    shared = spark.sparkContext.broadcast(gain.astype(np.float32))

    @F.arrow_udf("double")
    def difference(addresses: pa.Array) -> pa.Array:
        runs, starts = address_runs(addresses)
        gains = np.r_[0, np.cumsum(shared.value[runs], dtype=np.float64)]
        return pa.array(np.diff(gains[starts]) / np.diff(starts))

    steps = F.round(F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), difference("address"))) * _STEPS)
    seen = decided.where("held_out").groupBy(steps.cast("long").alias("step")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")).toArrow()
    limit = calibrated_limit(*(seen[x].to_numpy() for x in ("step", "accepted", "rejected"))) if both else 0.0
    rows = rows.withColumn("difference", difference("address") - limit)
    allow = F.when(F.col("rule").isNull(), F.col("difference") >= 0).otherwise(F.col("rule").isin(allowed))
    return rows.select("page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "difference")

"""Language identification that weighs a text against what its page, address and host declare.

Each kind of evidence is a factor of Bayes' rule: how likely the text is in each language, how often pages of a
language carry such a declaration or address suffix, and how often the host, or else its domain, has that language.
All but the first come from grouped counts over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetload.llm.tables import staged
from fleetload.session import ship_package

OTHER = "other"
_FEATURES = 1 << 16
#: Neighbouring letters depend on each other; a text counts as this many independent ones at most.
_MOST_EVIDENCE = 200.0
#: Letters as such (A to Z as a to z, all bytes of other scripts), everything else as a blank.
_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def letter_triples(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and hashed triples of letters of a text column, in blocks of limited size."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    for low in range(int(offsets[0]), int(offsets[-1]) - 2, 1 << 19):
        high = min(low + (1 << 19), int(offsets[-1]) - 2)
        x = _LETTER[data[low : high + 2]]
        code = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA6B) + x[2:] * np.uint32(0xC2B2AE35))
        row = np.searchsorted(offsets, np.arange(low, high), side="right") - 1
        inside = (np.arange(low, high) + 2 < offsets[row + 1]) & (x[1:-1] != 32) & ((x[:-2] != 32) | (x[2:] != 32))
        yield row[inside], ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16))[inside]


def text_model(labelled: DataFrame, rows: int) -> tuple[list[str], np.ndarray]:
    """Log-likelihoods of letter triples by language, from about ``rows`` labelled texts chosen by hash.

    ``labelled`` has ``text`` and ``language``. The last language, ``other``, finds all triples equally likely: a
    text that no known language explains better belongs to it.
    """
    share = min(1.0, rows / max(1, labelled.where("language is not null").count()))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["language"].to_pylist(), dtype=object)
            for row, code in letter_triples(batch["text"]):
                for name in set(names[np.unique(row)]):
                    own = np.bincount(code[names[row] == name], minlength=_FEATURES)
                    sums[name] = sums.get(name, 0) + own
        for name, own in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * _FEATURES), pa.array(np.arange(_FEATURES)), pa.array(own)],
                                             ["language", "code", "n"])

    found = labelled.where(F.col("language").isNotNull() & F.col("text").isNotNull() & chosen).select("language", "text")
    found = found.mapInArrow(count, "language string, code long, n long").where("n > 0")
    found = found.groupBy("language", "code").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    names = sorted(found["language"].unique())
    table = np.full((_FEATURES, len(names) + 1), 0.1)
    table[found["code"], found["language"].map(names.index).astype(int)] += found["n"]
    return [*names, OTHER], np.log(table / table.sum(axis=0)).astype(np.float32)


def identify_languages(rows: DataFrame, labelled: DataFrame, training_rows: int = 20_000,
                       least_probability: float = 0.5) -> DataFrame:
    """Find the language of every row, and whether it is certain enough to accept it.

    ``rows`` has ``text`` and the strings ``declared`` (language named in the markup), ``suffix`` (of the address) and
    ``host``, each of which may be null; other columns are passed on. ``labelled`` has example texts with their
    ``language``; about ``training_rows`` of them are used.

    Returns the other columns with ``language``, ``probability`` and ``accepted``. Texts without letters have no
    language: null, probability 0, not accepted. Repeated rows return as often as they come. Without any labelled
    text nothing can be accepted.
    """
    spark = rows.sparkSession
    ship_package(spark)
    names, table = text_model(labelled, training_rows)
    shared = spark.sparkContext.broadcast(table)
    evidence = ["declared", "suffix", "host"]
    rows = rows.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    kept = [x for x in rows.columns if x != "text"]

    def likelihoods(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, n = np.zeros((batch.num_rows, len(names))), np.zeros(batch.num_rows)
            for row, code in letter_triples(batch["text"]):
                if len(row):
                    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                    sums[row[first]] += np.add.reduceat(shared.value[code], first, axis=0)
                    n[row[first]] += np.diff(np.r_[first, len(row)])
            sums *= (np.minimum(n, _MOST_EVIDENCE) / np.maximum(n, 1))[:, None]
            best = [names[i] if k else None for i, k in zip(sums.argmax(axis=1), n, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, sums.size + 1, len(names), dtype=np.int32)), sums.ravel())
            yield pa.RecordBatch.from_arrays([*[batch[x] for x in kept], lists, pa.array(best, pa.string())],
                                             [*kept, "_text", "_guess"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    seen = staged(rows.mapInArrow(likelihoods, f"{fields}, _text array<double>, _guess string"), "text-likelihoods")
    seen = seen.withColumn("_domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$|^[^.]*$", 0))

    totals = {r["_guess"]: r["count"] for r in seen.where("_guess is not null").groupBy("_guess").count().collect()}
    everything = sum(totals.values())
    languages = F.array(*[F.lit(x) for x in names])

    def tally(key: str) -> DataFrame:
        """For each value of a column, how many texts of each language have it."""
        counts = seen.where(F.col(key).isNotNull() & F.col("_guess").isNotNull()).groupBy(key, "_guess").count()
        by_language = F.map_from_entries(F.collect_list(F.struct("_guess", "count")))
        return counts.groupBy(key).agg(by_language.alias("_n"), F.sum("count").alias("_all"))

    def share(key: str) -> DataFrame:
        """Log-probability of a declaration or suffix in each language."""
        total = F.array(*[F.lit(float(totals.get(x, 0))) for x in names])
        value = F.zip_with(languages, total, lambda x, t: F.log((F.coalesce(F.col("_n")[x], F.lit(0)) + 0.5) / (t + 5.0)))
        return tally(key).select(key, value.alias(f"_{key}"))

    overall = F.array(*[F.lit((totals.get(x, 0) + 0.5) / (everything + 0.5 * len(names))) for x in names])

    def smoothed(counts: Column, size: Column, above: Column) -> Column:
        """Shares of languages, drawn towards those of the level above as if it had added ten texts."""
        return F.zip_with(languages, above, lambda x, p: (F.coalesce(counts[x], F.lit(0)) + 10 * p) / (size + 10))

    domains = tally("_domain").select("_domain", smoothed(F.col("_n"), F.col("_all"), overall).alias("_of_domain"))
    hosts = tally("host").withColumn("_domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$|^[^.]*$", 0))
    hosts = hosts.join(domains, "_domain").select(
        "host", F.transform(smoothed(F.col("_n"), F.col("_all"), F.col("_of_domain")), lambda p: F.log(p)).alias("_host"))

    for key, found in (("declared", share("declared")), ("suffix", share("suffix")), ("host", hosts)):
        seen = seen.join(found, key, "left")
    score = F.col("_text")
    for key in evidence:
        missing = F.transform(overall, lambda p: F.log(p)) if key == "host" else F.array_repeat(F.lit(0.0), len(names))
        score = F.zip_with(score, F.coalesce(F.col(f"_{key}"), missing), lambda a, b: a + b)
    seen = seen.withColumn("_score", score).withColumn("_best", F.array_max("_score"))
    total = F.aggregate("_score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_best")))
    found = F.col("_letters")
    language = F.when(found, F.element_at(languages, F.array_position("_score", F.col("_best")).cast("int")))
    seen = seen.withColumns({"language": language, "probability": F.when(found, 1 / total).otherwise(0.0)})
    accepted = found & (F.col("language") != OTHER) & (F.col("probability") >= least_probability)
    return seen.select(*[x for x in kept if x not in (*evidence, "_letters")], "language", "probability",
                       F.coalesce(accepted, F.lit(False)).alias("accepted"))

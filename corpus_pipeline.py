"""From raw documents to training sequences: known languages, no near duplicates, no repeated passages, packed.

``run(spark, data_dir)`` applies the stages to the table ``documents`` of a data folder. Each stage takes what its
predecessor kept and returns the same columns; the last returns where the pieces of each document lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetload.llm.jaccard import near_duplicate_groups, row_key
from fleetload.llm.language import identify_languages
from fleetload.llm.packing import pack_documents
from fleetload.llm.passages import repeated_passages, without_passages
from fleetload.llm.queries import tokenizer_file
from fleetload.llm.tables import staged
from fleetload.operators.joins import checked_broadcast
from fleetload.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; ``lang`` becomes the language found.

    Null texts and those without letters go. Repeated rows and extra columns of any name stay as they are.
    """
    digest = F.xxhash64(*[docs[x] for x in ("doc_id", "text", "lang", "source")])
    rows = docs.select(digest.alias("digest"), "text", F.col("lang").alias("named"), F.lower("lang").alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    found = identify_languages(rows, docs.select("text", F.lower("lang").alias("language")))
    # most documents are in the language they name, so only the others are looked up
    changed = found.where("not accepted or not named <=> language").groupBy("digest").agg(
        F.first("accepted").alias("accepted"), F.first("language").alias("language"))
    changed = checked_broadcast(staged(changed, "languages"))
    kept = docs.join(changed, digest == changed["digest"], "left").where(F.coalesce(changed["accepted"], F.lit(True)))
    return kept.select(*[F.coalesce(changed["language"], docs[c]).alias(c) if c == "lang" else docs[c] for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group that shares four fifths of its five-word runs.

    Rows are judged by id and text, so different texts under one ``doc_id`` all stay. Of repeated rows one stays, and
    rows without ``doc_id`` come last in their group. Blank texts are in no group and stay.
    """
    groups = near_duplicate_groups(docs).where("group_key is not null")
    rows = staged(groups.groupBy("group_key", "row_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")), "grouped-rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = rows.groupBy("group_key").agg(F.min_by("row_key", order).alias("first"), F.sum("n").alias("all")).where("all > 1")
    copies = rows.join(first, "group_key").select("row_key", (F.col("row_key") == F.col("first")).alias("stays"), "n")
    copies = staged(copies.where("not stays or n > 1"), "near-duplicates")

    key = row_key(docs)
    others = checked_broadcast(copies.select("row_key"))
    kept = docs.join(others, key == others["row_key"], "left_anti")
    repeated = checked_broadcast(copies.where("stays").select("row_key"))
    once = docs.join(repeated, key == repeated["row_key"]).select(
        repeated["row_key"].alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return kept.union(once.groupBy("key").agg(F.first("row").alias("row")).select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; documents left without text go."""
    cut = without_passages(docs, repeated_passages(docs))
    return cut.where(F.col("text").rlike(r"\S"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages, each to the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

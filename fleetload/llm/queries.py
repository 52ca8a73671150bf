"""Ready-made jobs: each applies one operator of this package to its whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetload.llm.alignment import align_tokenizers
from fleetload.llm.byte_bpe import encode_documents, ranks_of_lines
from fleetload.llm.jaccard import near_duplicate_groups
from fleetload.llm.language import identify_languages
from fleetload.llm.language_model import score_documents
from fleetload.llm.packing import pack_documents
from fleetload.llm.passages import repeated_passages
from fleetload.llm.shards import interleaved_shards
from fleetload.llm.sketches import edited_fingerprints
from fleetload.llm.url_filter import judge_addresses
from fleetload.llm.vector_search import top_inner_products
from fleetload.llm.whitening import whiten
from fleetload.llm.wrappers import extract_main_text
from fleetload.session import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, or else from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, by integer inner product."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, each with the mixture of sources of the whole."""
    placed = interleaved_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 1,024 tokens."""
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    return pack_documents(read_table(spark, data_dir, "documents"), definition)


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 runs of four words."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they are."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document under the multilingual byte-level vocabulary."""
    ranks = ranks_of_lines(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encode_documents(read_table(spark, data_dir, "documents"), ranks)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and web page.

    Documents have a declared language and a source; pages have the language of their markup, the language part of
    their address and a host. Labelled documents teach the letters of each language.
    """
    docs, pages = (read_table(spark, data_dir, x) for x in ("documents", "pages"))
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    code = r"(?i)^\s*([a-z]{2,3})\b"
    rows = docs.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.regexp_extract("lang", code, 1).alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"),
    ).union(pages.select(
        F.lit(None).cast("long"), "page_id", visible,
        F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1),
        F.regexp_extract("url", r"^[^/]*//[^/]*\.([a-z]+(?:/[a-z]{2}(?=/))?)", 1),
        F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)))
    rows = rows.withColumns({x: F.nullif(F.lower(x), F.lit("")) for x in ("declared", "suffix", "host")})
    return identify_languages(rows, docs.select("text", F.lower("lang").alias("language")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them, by id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


#: Hosts and paths whose pages are always taken or always left out.
ADDRESS_RULES = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False, "net/fr/": False}


def accepted_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each web page, by rules on its address or else by the characters of the address."""
    return judge_addresses(read_table(spark, data_dir, "pages"), ADDRESS_RULES)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece-based tokenizer match in every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(),
                            tokenizer_file("piece_bpe_32k.model"))

"""The operators applied to whole tables of one folder.

Each function takes the session and the folder that holds the tables.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpscope.llm.chat_format import format_conversations, read_turns, unescape
from perpscope.llm.exact_dedup import exact_duplicates
from perpscope.llm.importance import resample
from perpscope.llm.line_dedup import line_bitmaps, without_lines
from perpscope.llm.manifest import leaf_digest, proven_rows
from perpscope.llm.mixing import mixed_amounts, mixing_plan, ordered_copies
from perpscope.llm.near_dedup import near_duplicates
from perpscope.llm.packing import pack_documents
from perpscope.llm.quality import quality_scores
from perpscope.llm.sharding import balanced_shards
from perpscope.llm.storage import stored
from perpscope.llm.token_counts import token_length_histogram
from perpscope.llm.tokens import tokenizer_definition
from perpscope.llm.url_filter import UrlRule, filter_urls
from perpscope.llm.vector_links import linked_vectors
from perpscope.sources.tables import read_table

URL_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def word_tokenizer() -> str:
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is for measuring only, never for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learnable_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which row stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    scored = quality_scores(read_table(spark, folder, "documents"), learnable_labels(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each run of a document's tokens lies in sequences of 2048, with a checksum."""
    def checksums(pieces: pa.RecordBatch) -> pa.RecordBatch:
        ids = pieces.column("ids")
        values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        crc = np.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], np.int64)
        return pieces.append_column("ids_crc32", pa.array(crc)).select(columns)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer(),
                          result=checksums, schema=", ".join(f"{c} long" for c in columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights holds of each document, and where."""
    docs = read_table(spark, folder, "documents")
    plan = stored(mixing_plan(docs), "mix_plan")
    return mixed_amounts(ordered_copies(docs, plan), plan).select("doc_id", "size", "source_size", "target", "taken", "copies", "positions")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that nearly coincide, with the one that stays."""
    return linked_vectors(read_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages their URLs allow, by rules and a model of the URLs that rules decide."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of all conversations, read back from their training texts."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    return (format_conversations(conversations)
            .select("conv_id", turns.alias("turns"), F.array_join(trained, "").alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    "formatted_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of 24 and the place there of each document, shards being equal in bytes."""
    sharded = balanced_shards(read_table(spark, folder, "documents"), 24)
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                          F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that every context limit leaves."""
    return token_length_histogram(read_table(spark, folder, "documents"), word_tokenizer())


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth of them drawn by it."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def tampered_text(doc_id: Column, text: Column) -> Column:
    """The text, in lower case for a fifth of the documents: a change that a manifest must reveal."""
    chosen = F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
    return F.when(chosen, F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a hash tree by source, checked against partly altered texts."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = tampered_text(F.col("doc_id"), F.col("text"))
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "source", leaf_digest([*fields, "text"]).alias("leaf"), leaf_digest([*fields, altered]).alias("found_leaf"))
    return proven_rows(leaves, present="found_leaf").select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents have."""
    docs = read_table(spark, folder, "documents")
    return without_lines(docs, line_bitmaps(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

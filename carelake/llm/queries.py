"""Jobs that apply each operator to its whole table under a folder of Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    byte_bpe, embedding_dedup, language_id, near_duplicates, packing, quality_rules, secret_scan,
    token_counts, token_files, virtual_slots,
)
from carelake.llm.storage import scratch_root

SHARDS = 24


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model fitted on labelled documents that aren't held out."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    named = language_id.identify(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document with digests of their positions; sources own what they hold."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    found = secret_scan.scan_secrets(docs, "source", "source", keep_text=False)

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))

    base = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("bare"))
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: ~s["example"])).cast("long").alias("n_live"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    path = f"{scratch_root(spark)}/slot-map-{uuid.uuid4().hex}"
    placed = virtual_slots.shard_records(documents(spark, root), SHARDS, path)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of at most 1,024 tokens."""
    pieces = packing.cut_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token files and read them back."""
    path = f"{scratch_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(documents(spark, root), path, tokenizer_file("word_bpe_49k.json"))
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes decoded from them, as digests."""
    coded = byte_bpe.encode_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicate documents of every document, and which one of each class is kept."""
    return near_duplicates.group_near_duplicates(documents(spark, root).select("doc_id", "text")).drop("text")


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings among those with the same label."""
    return embedding_dedup.link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a unigram model of a ranked vocabulary."""
    return token_counts.count_tokens(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether it is worth keeping."""
    return quality_rules.judge_documents(documents(spark, root))

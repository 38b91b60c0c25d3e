"""Jobs over the tables of a folder, one per operator.

Each takes ``(spark, folder)`` and returns what the operator did to every row
of its table, with digests in place of long texts and id sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.llm import (
    bpe, exact_dedup, grammar, lines, main_text, packing, pii, quality, simhash, superminhash, warc,
    whitening,
)
from perivox.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoded bytes."""
    return bpe.round_trip(documents(spark, folder), _tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and component of near-duplicates of every document."""
    return simhash.near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into training sequences, with digests of their ids."""
    return packing.pack(documents(spark, folder), _tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to compressed token files; each document read back."""
    target = scratch_path(spark, "token-files")
    grammar.write_token_files(documents(spark, folder), target, _tokenizer_file("byte_bpe_50k.json"))
    return grammar.read_token_files(spark, target).select(
        F.col("id").alias("doc_id"), "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines")


def drop_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.deduplicate(documents(spark, folder))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives without repeated payloads; the records read back.

    Size and digest of the payload are computed from what was read for
    responses, and taken from the headers for revisits.
    """
    target = scratch_path(spark, "archives")
    archive = warc.write_archives(pages(spark, folder), target)
    response = F.col("record_type") == "response"
    return warc.read_archives(spark, target, archive).select(
        F.col("record").cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes"))
        .cast("long").alias("payload_bytes"),
        F.when(response, warc.payload_digest(F.col("payload")))
        .otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, and where all spans lie."""
    found = pii.find(documents(spark, folder), pii.train(spark))
    listed = lambda column: F.array_join(F.transform(
        column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS[:4]],
                        F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one repeats."""
    return lines.deduplicate_lines(documents(spark, folder)).select("doc_id", "text")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract(pages(spark, folder).select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("html").alias("text"),
                        F.length("html").cast("long").alias("n_chars"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight leading components, each with variance one.

    A ``deviation`` beyond 64 bits is null.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return whitening.whiten_embeddings(vectors).select(
        "vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        "explained", "identity_error")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document among those that share four fifths of their word pairs."""
    return superminhash.near_duplicates(documents(spark, folder), words_per_shingle=2)

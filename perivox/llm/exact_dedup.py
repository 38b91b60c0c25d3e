"""Exact de-duplication that no single popular text can slow down.

Copies are combined in three steps: within each input partition (Spark's
partial aggregation), then per digest and salt, then over the salts.  A text
that fills a third of the corpus thus reaches its last task as one row per
salt.  The whole text is a grouping key at every step, so two texts are never
taken for equal because of their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 64


def _identity(text: Column) -> list[Column]:
    """What leads a document back to its group, without moving its text again."""
    return [F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("text_hash"),
            F.octet_length(text).alias("text_bytes")]


def deduplicate(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """For every document, the copy that stays: the one with the largest id.

    Returns one row per input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Null texts count as empty ones.  Rows that
    repeat the kept id with the same text are all marked as kept.  A null id
    stays only where its whole group has no other.
    """
    rows = documents.select(F.col(id_column).alias("id"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    identified = rows.select("id", *_identity(F.col("text")), "text")
    keys = ["text_sha256", "text_hash", "text_bytes", "text"]
    salted = (identified.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
              .groupBy("salt", *keys).agg(F.max("id").alias("keep_id"), F.count("*").alias("n")))
    groups = (salted.groupBy(*keys)
              .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
              .drop("text"))
    found = identified.drop("text").join(groups, keys[:3])
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

"""Near-duplicate documents by SuperMinHash signatures.

Each shingle puts its ranks, in an order of its own, into all slots of the
signature, and every slot keeps the lowest.  Since a shingle's ranks are all
different, signatures scatter less than those of independent hashes; and once
every slot has a low rank the remaining ones cannot matter, so long texts
finish after one.  Texts that share a band of slots are compared by their full
sets of shingles, and the links are resolved to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.llm.batches import bounded, texts
from perivox.llm.candidates import similar_components
from perivox.session import discard, materialize, write_scratch

WORDS_PER_SHINGLE = 5
# Percent of the shingles of two texts that both must have.
SIMILARITY = 80
# Texts at that similarity share a band with a probability of
# 1 - (1 - 0.8 ** 4) ** 32, which leaves out one pair in twenty million.
BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS
# How far under the similarity the share of equal slots may be for a pair to be
# read again: four standard deviations of a signature.
LEAST_AGREEMENT = 0.8 - 4 * 0.03
# Shingles that are ranked at a time.
BLOCK = 4096


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle, and one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh3_64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words_per_shingle, len(words)) - 1
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts.tolist(), ends[last:].tolist())),
                                 np.uint64, len(words) - last))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest rank in every slot over all shingles.

    The j-th rank of a shingle is a random number from j to j + 1 and goes to
    the j-th slot in the shingle's own order of them, which is drawn card by
    card.  Ranks above all slots are never drawn.
    """
    lowest = np.full(SLOTS, np.inf)
    for start in range(0, len(shingles), BLOCK):
        block = shingles[start:start + BLOCK]
        every = np.arange(len(block))
        order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(block), 1))
        for j in range(SLOTS):
            if lowest.max() < j:
                break
            drawn = _mix(block + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
            card = j + (((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - j)) >> np.uint64(32)).astype(np.int64)
            slot = order[every, card]
            order[every, card] = order[:, j]
            np.minimum.at(lowest, slot, j + (drawn >> np.uint64(32)) / 2 ** 32)
    return lowest


def sign(documents: DataFrame, id_column: str, text_column: str, words_per_shingle: int) -> DataFrame:
    """``id``, ``n_shingles``, ``key``, ``bands`` and ``sketch`` of every whole text.

    ``key`` is a hash of the set of shingles, null if it is empty; ``sketch``
    has a byte per slot.  ``text_key`` is a hash of the text.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = [shingle_set(text, words_per_shingle) for text in texts(batch.column(1))]
            if not sets:
                continue
            mixed = _mix(np.array([signature(s) for s in sets]).view(np.uint64))
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for row in range(ROWS):
                bands = _mix(bands + mixed[:, row::ROWS])
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            ends = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
            yield pa.record_batch([
                batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array(keys, np.uint64).view(np.int64), mask=np.array([not len(s) for s in sets])),
                pa.ListArray.from_arrays(ends, bands.ravel().view(np.int64)),
                pa.array([row.tobytes() for row in mixed.astype(np.uint8)], pa.binary())],
                ["id", "text_key", "n_shingles", "key", "bands", "sketch"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        work, f"id {kind}, text_key long, n_shingles long, key long, bands array<long>, sketch binary")


def _promising(pairs: DataFrame, signed: DataFrame, similarity: int) -> DataFrame:
    """The pairs that can be similar by the sizes of their sets, and are by their sketches."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SLOTS)
                           for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((left == right).mean(axis=1) >= LEAST_AGREEMENT))

    side = lambda name, other: signed.select(F.col("key").alias(name), F.col("sketch").alias(f"{name}_sketch"),
                                             F.col("n_shingles").alias(f"{name}_size"))
    both = pairs.join(side("a", "b"), "a").join(side("b", "a"), "b").where(
        100 * F.least("a_size", "b_size") >= similarity * F.greatest("a_size", "b_size"))
    return both.select("a", "b", "a_sketch", "b_sketch").mapInArrow(work, "a long, b long")


def _similar(pairs: DataFrame, representatives: DataFrame, similarity: int, words_per_shingle: int) -> DataFrame:
    """The pairs whose full sets of shingles are similar enough."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, first, second in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3))):
                if a != last:
                    last, left = a, shingle_set(first, words_per_shingle)
                right = shingle_set(second, words_per_shingle)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= similarity * (len(left) + len(right) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(representatives.toDF("b", "right"), "b").join(representatives.toDF("a", "left"), "a")
    return both.select("a", "b", "left", "right").mapInArrow(work, "a long, b long")


def _sets(words_per_shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of shingles of every text, as an array."""
    for batch in bounded(batches):
        sets = [shingle_set(text, words_per_shingle).view(np.int64) for text in texts(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = WORDS_PER_SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """The component of near-duplicates that every document belongs to.

    Documents are linked if at least ``similarity`` percent of the shingles
    that either has are in both.  Returns one row per input row: the id
    column, ``n_shingles``, ``component_id`` (the smallest id that can be
    reached) and ``kept``, true for the document of that id.

    Null, empty and blank texts have no shingles and are linked with nothing,
    not even with one another.  Rows that repeat an id count one by one.  A
    null id is the smallest of its component only if all its ids are null.
    """
    signed = materialize(sign(documents, id_column, text_column, words_per_shingle), "signatures")
    filled = signed.where("key IS NOT NULL")
    distinct = materialize(filled.dropDuplicates(["key"]).select("key", "bands", "sketch", "n_shingles"),
                           "distinct-signatures")
    firsts = filled.groupBy("key").agg(F.min("id").alias("first"), F.min(F.struct("id", "text_key")).alias("row"))

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))

    def texts_of(keys: DataFrame) -> DataFrame:
        """``key`` and the text of one document for each key."""
        wanted = keys.join(firsts, "key")
        return rows.join(wanted, rows["id"].eqNullSafe(F.col("row.id")) & (rows["text_key"] == F.col("row.text_key"))) \
            .select("key", "text").dropDuplicates(["key"])

    def verify(pairs: DataFrame) -> DataFrame:
        promising = materialize(_promising(pairs, distinct, similarity), "promising-pairs")
        keys = promising.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        chosen, folder = write_scratch(texts_of(keys), "compared-texts")
        found = materialize(_similar(promising, chosen, similarity, words_per_shingle), "similar-texts")
        discard(folder)
        return found

    def shingle_sets(keys: DataFrame) -> DataFrame:
        return texts_of(keys).mapInArrow(partial(_sets, words_per_shingle), "key long, shingles array<long>")

    linked = similar_components(distinct.select("key", "bands"), verify, shingle_sets, similarity / 100)
    members = firsts.select("key", "first").join(linked.withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = members.join(smallest, "component").select("key", "component_id")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return signed.select("id", "n_shingles", "key").join(labelled, "key", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))

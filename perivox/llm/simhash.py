"""SimHash near-duplicates by pigeonhole blocks.

A fingerprint has 64 bits, each set by the majority of the text's shingle
hashes.  It is cut into three blocks more than the bits that may differ, so
every close pair agrees in at least one choice of three blocks.
Fingerprints are joined on those choices and their distance is verified; the
links are then resolved to components.  Equal fingerprints are one node, so a
text with many copies costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perivox.llm.batches import bounded, texts
from perivox.llm.components import connected_components
from perivox.session import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; one without words has the fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words_per_shingle, len(words)) - 1
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts.tolist(), ends[last:].tolist())], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
    bits = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` of every whole text; null counts as an empty text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = [fingerprint(text, words_per_shingle) for text in texts(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())],
                                  ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, fingerprint long")


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _block_masks(max_distance: int) -> list[int]:
    """Every choice of three blocks out of ``max_distance + 3``, as a bit mask.

    At most ``max_distance`` blocks hold a differing bit, so a close pair
    agrees in at least one choice.
    """
    n = max_distance + 3
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(choice)) for choice in combinations(blocks, 3)]


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(distinct: DataFrame, max_distance: int, crowded: int = 500) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    Members of a block choice are compared with one another.  Where more than
    ``crowded`` share one, pairs would grow with the square of their number;
    these fingerprints are linked by ``_links_by_neighbours`` instead.
    """
    keys = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in _block_masks(max_distance)
    ])).alias("choice", "block"))
    full = keys.groupBy("choice", "block").count().where(F.col("count") > crowded).drop("count")
    sparse = keys.join(full, ["choice", "block"], "left_anti")
    pairs = (sparse.withColumnRenamed("fingerprint", "a")
             .join(sparse.withColumnRenamed("fingerprint", "b"), ["choice", "block"])
             .where((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_distance))
             .select("a", "b"))
    dense = keys.join(full, ["choice", "block"], "left_semi").select("fingerprint").distinct()
    return pairs.union(_links_by_neighbours(dense, max_distance))


def _links_by_neighbours(dense: DataFrame, max_distance: int) -> DataFrame:
    """The same links without pairs: through the numbers close to two fingerprints.

    Two fingerprints are at most 2r bits apart exactly if some number lies
    within r bits of both, so each is linked to the smallest fingerprint
    around every number near it.    """
    radius = max_distance // 2
    masks = [_signed(sum(1 << bit for bit in bits))
             for r in range(radius + 1) for bits in combinations(range(64), r)]
    near = dense.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("number"))
    smallest = near.groupBy("number").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return (near.join(smallest.drop("n"), "number")
            .where((F.col("a") != F.col("b")) & (_distance("a", "b") <= max_distance)).select("a", "b"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_distance: int = 2) -> DataFrame:
    """The component of near-duplicates that every document belongs to.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits (an even number).  Returns one row per input row:
    the id column, ``fingerprint`` (long) and ``component_id``, the smallest
    id that can be reached.  Null and empty texts have the fingerprint 0 and
    are linked like any other; a null id is never a component's smallest.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    found = materialize(fingerprints(documents, id_column, text_column, words_per_shingle),
                        "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = connected_components(materialize(
        close_pairs(distinct, max_distance), "close-fingerprints"))
    members = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = members.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(labelled, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")

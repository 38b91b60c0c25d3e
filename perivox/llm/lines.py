"""De-duplication of lines that are equal or nearly so, over all documents.

Every line's eight-character shingles are hashed, and minima of the hashes
under different masks form its MinHash signature.  Lines that agree in a band
of the signature are compared shingle by shingle; those with a Jaccard
similarity of 0.8 or more are linked, and of each component of links only the
first line in the corpus stays.  Everything is a built-in Spark function.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perivox.llm.candidates import similar_components, similar_links
from perivox.session import materialize

SHINGLE = 8
SIMILARITY = 0.8
# Bands of the signature and hashes in each: lines at the similarity above
# agree in at least one with a probability of 1 - (1 - 0.8 ** 4) ** 8 = 0.99.
BANDS, ROWS = 8, 4
# Lines are cut into chunks that overlap by a shingle less one character, which
# bounds the memory that a long line takes.
CHUNK = 1024
# Bytes of a character in UTF-32: with a fixed width, a shingle is taken out
# without counting characters from the start.
WIDTH = 4
NOT_BLANK = r"[^\x20\x09-\x0D]"


def occurrences(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every line of every text: ``id``, ``place`` in the text, ``line`` and its hash ``key``."""
    return (documents.select(F.col(id_column).alias("id"),
                             F.posexplode(F.split(F.coalesce(F.col(text_column), F.lit("")), "\n"))
                             .alias("place", "line"))
            .withColumn("key", F.xxhash64("line")))


def _chunks(line: str) -> Column:
    """Overlapping chunks of a line, in UTF-32, that together hold each of its shingles once."""
    return F.transform(F.regexp_extract_all(
        line, F.lit(rf"(?s)(?=(.{{{SHINGLE},{CHUNK + SHINGLE - 1}}})).{{1,{CHUNK}}}"), F.lit(1)),
        lambda chunk: F.encode(chunk, "UTF-32"))


def _starts(chunk: Column) -> Column:
    """Where the shingles of a chunk start, in bytes from one on."""
    return F.sequence(F.lit(1), F.length(chunk) - (SHINGLE * WIDTH - 1), F.lit(WIDTH))


def _shingle(chunk: Column, start: Column) -> Column:
    return F.substring(chunk, start, F.lit(SHINGLE * WIDTH))


def signatures(lines: DataFrame) -> DataFrame:
    """``key`` and ``bands`` of every line of eight characters or more.

    The shingles are those that lines are compared by.  Equal lines have equal
    ones, so their minima merge before the shuffle and each task sends a
    popular line once.
    """
    masks = [random.Random(k).getrandbits(32) - 2 ** 31 for k in range(BANDS * ROWS)]
    chunks = lines.select("key", F.explode(_chunks("line")).alias("chunk"))
    shingles = chunks.select("key", "chunk", F.explode(_starts(F.col("chunk"))).alias("at"))
    hashed = shingles.select("key", F.hash(_shingle(F.col("chunk"), F.col("at"))).alias("h"))
    signed = hashed.groupBy("key").agg(*[
        F.min(F.col("h").bitwiseXOR(F.lit(mask))).alias(f"m{k}") for k, mask in enumerate(masks)])
    return signed.select("key", F.array(*[
        F.xxhash64(F.lit(band), *[f"m{band * ROWS + row}" for row in range(ROWS)])
        for band in range(BANDS)]).alias("bands"))


def _shingles(line: str) -> Column:
    """The set of a line's eight-character shingles, as 64-bit hashes."""
    return F.array_distinct(F.flatten(F.transform(_chunks(line), lambda chunk: F.transform(
        _starts(chunk), lambda at: F.xxhash64(_shingle(chunk, at))))))


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose exact Jaccard similarity is high enough."""
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select(
        "a", "b", _shingles("left").alias("left"), _shingles("right").alias("right"))
    compared = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"),
                           (F.size("left") + F.size("right")).alias("total"))
    alike = F.col("shared") / (F.col("total") - F.col("shared")) >= similarity
    return materialize(compared.where(alike).select("a", "b"), "line-links")


def _searched(search: Callable[..., DataFrame], lines: DataFrame, similarity: float) -> DataFrame:
    """What ``search`` makes of the lines' signatures and their exact similarities."""
    texts: list[DataFrame] = []

    def verify(pairs: DataFrame) -> DataFrame:
        if not texts:  # the first pairs have all lines that are ever compared
            keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
            texts.append(materialize(
                lines.select("key", "line").join(keys, "key").dropDuplicates(["key"]), "line-texts"))
        return _alike(pairs, texts[0], similarity)

    return search(signatures(lines), verify, lambda keys: texts[0].join(keys, "key").select(
        "key", _shingles("line").alias("shingles")), similarity)


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` between lines whose exact Jaccard similarity is high enough.

    They connect all similar lines that share a band, but not every such pair
    has a link of its own.
    """
    return _searched(similar_links, lines, similarity)


def deduplicate_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without lines that an earlier line equals or nearly equals.

    Earlier means a smaller id, or further up in the same text.  Blank lines
    stay; lines of fewer than eight characters go only if they are equal.  All
    rows stay with their other columns; a text may become empty, and a null
    text stays null.  Rows that repeat an id are one text after another to
    this function, so ids should be unique; a null id comes first.
    """
    lines = occurrences(documents, id_column, text_column).where(F.col("line").rlike(NOT_BLANK))
    linked = _searched(similar_components, lines, similarity)
    placed = (lines.select("id", "place", "key")
              .join(linked.withColumnRenamed("node", "key"), "key", "left")
              .select("id", "place", F.coalesce("component", "key").alias("group")))
    placed = materialize(placed, "placed-lines")
    first = placed.groupBy("group").agg(F.min(F.struct("id", "place")).alias("first"))
    dropped = (placed.join(first, "group")
               .where(~F.struct("id", "place").eqNullSafe(F.col("first")))
               .groupBy("id").agg(F.collect_list("place").alias("places")))
    return _without(documents, dropped, id_column, text_column)


def _without(documents: DataFrame, dropped: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``documents`` without the lines at the places listed for their ids."""
    names = {"id": "_dropped_id", "places": "_dropped_places"}
    joined = documents.join(dropped.withColumnsRenamed(names), F.col(id_column).eqNullSafe(
        F.col("_dropped_id")), "left")
    lines = F.split(text_column, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped_places"))
    text = F.when(F.col("_dropped_places").isNull(), F.col(text_column)).otherwise(
        F.transform(F.array(lines), lambda all_lines: F.array_join(
            F.transform(kept, lambda place: all_lines[place]), "\n"))[0])
    return joined.select(*[text.alias(name) if name == text_column else F.col(name)
                           for name in documents.columns])

"""Search for similar items among those that share a band of their signature.

Small bands are compared completely.  A crowded one would give pairs by the
square of its size, but most of its members are variants of one thing: each is
compared with a few members drawn from the band, which connects most of them.
What is left apart then is compared by its rarest shingles, which misses no
similar pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.llm.components import connected_components
from perivox.session import discard, materialize, write_scratch

# Members of a band up to which all are compared with one another.
CROWDED = 32
# Members that are drawn from a larger band.
DRAWN = 6
# Of those drawn from all its bands, the number that a member is compared with.
CLOSEST = 12


def _drawn(crowded: DataFrame) -> DataFrame:
    """``key`` and ``other``: every key of a band with a few that are drawn from it.

    Those are members that share many bands with others, which most variants of
    one thing resemble.  Among equals each is the highest of another hash, so that
    no band is gathered.  Of all that its bands draw, a key gets the few that it
    shares most of them with.
    """
    company = crowded.groupBy("key").agg(F.count("*").alias("shares"))
    ranked = crowded.join(company, "key").withColumn("shares", F.floor(F.log2("shares") * 2))
    typical = ranked.groupBy("band").agg(*[F.max_by("key", F.shiftleft("shares", 50) + F.shiftrightunsigned(
        F.xxhash64(F.lit(k), "key"), 14)).alias(f"k{k}") for k in range(DRAWN)])
    drawn = F.array(*[f"k{k}" for k in range(DRAWN)])
    met = crowded.join(typical.select("band", drawn.alias("drawn")), "band").groupBy("key").agg(
        F.flatten(F.collect_list("drawn")).alias("drawn"))
    often = F.transform(F.array_distinct("drawn"), lambda other: F.struct(
        F.size(F.filter("drawn", lambda one: one == other)).alias("times"), other.alias("other")))
    closest = met.select("key", F.explode(F.slice(F.sort_array(often, asc=False), 1, CLOSEST)).alias("found"))
    return closest.select("key", "found.other").where("key != other")


def _pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` to compare first; ``n`` is the number of keys in a band."""
    sets = shared.where(F.col("n") <= CROWDED).groupBy("band").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    among = (sets.select("keys", F.posexplode("keys").alias("at", "key"))
             .select("key", F.explode(F.expr("slice(keys, at + 2, size(keys))")).alias("other")))
    return among.union(_drawn(shared.where(F.col("n") > CROWDED))).select(
        F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()


def rare_pairs(sets: DataFrame, linked: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a``, ``b`` that hold all similar lines of different components.

    Two sets that are similar enough share one of their rarest shingles, if of
    each set all but ``similarity`` of its size, and one more, are looked at.
    ``at`` is a shingle's place from the rarest on: at the first one that two
    lines share, what follows must suffice for the similarity.  Of the lines
    with a shingle, those outside its most frequent component are joined with
    all, so a phrase whose variants are connected already costs no pairs.
    """
    each = sets.select("key", F.explode("shingles").alias("shingle"))
    counted = each.join(each.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    ranked = counted.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("all"))
    size = F.size("all")
    # The small number keeps rounding from making the prefix too short.
    prefix = F.slice("all", 1, (size - F.ceil(size * similarity - 1e-6) + 1).cast("int"))
    rare = (ranked.select("key", size.alias("size"), F.posexplode(prefix).alias("at", "found"))
            .select("key", "size", "at", "found.shingle")
            .join(linked.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("component", F.coalesce("component", "key")))
    rare, folder = write_scratch(rare, "rare-shingles")
    mixed = (rare.groupBy("shingle", "component").count().groupBy("shingle")
             .agg(F.max_by("component", "count").alias("main"), F.count("*").alias("components"))
             .where("components > 1").select("shingle", "main"))
    apart = rare.join(mixed, "shingle")
    a, b = apart.where("component != main").alias("a"), apart.alias("b")
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    needed = (F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.component") != F.col("b.component")) & (left >= needed))
    found = materialize(pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"))
                        .distinct(), "rare-pairs")
    discard(folder)
    return found


def _search(signed: DataFrame, verify: Callable[[DataFrame], DataFrame],
            shingle_sets: Callable[[DataFrame], DataFrame],
            similarity: float) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """The links of the first comparisons, the components they give and the links between these.

    The latter two are there only if a band is crowded.
    """
    bands = signed.select("key", F.explode("bands").alias("band"))
    company = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared, folder = write_scratch(bands.join(company, "band"), "bands")
    links = verify(_pairs(shared))
    crowded, linked, rest = shared.where(F.col("n") > CROWDED), None, None
    if not crowded.isEmpty():
        linked = materialize(connected_components(links), "connected")
        labelled = crowded.join(linked.withColumnRenamed("node", "key"), "key", "left").withColumn(
            "component", F.coalesce("component", "key"))
        apart = (labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high"))
        sets, sets_folder = write_scratch(
            shingle_sets(labelled.join(apart, "band").select("key").distinct()), "shingle-sets")
        rest = verify(rare_pairs(sets, linked, similarity))
        discard(sets_folder)
    discard(folder)
    return links, linked, rest


def merge_components(linked: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` after ``links`` have joined components of ``linked``.

    Only whole components are connected, so that this costs what ``links`` has
    and not what is linked already.
    """
    between = links
    for side in ("a", "b"):
        between = between.join(linked.toDF(side, f"{side}_component"), side, "left").withColumn(
            side, F.coalesce(f"{side}_component", side)).drop(f"{side}_component")
    merged = materialize(connected_components(between.select("a", "b")), "merged")
    old = linked.join(merged.toDF("component", "merged"), "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component"))
    return old.union(merged.join(linked, "node", "left_anti").select("node", "component"))


def similar_links(signed: DataFrame, verify: Callable[[DataFrame], DataFrame],
                  shingle_sets: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar items which share a band.

    ``signed`` has a ``key`` (long) per item and its ``bands``, an array of
    hashes that must differ between places.  ``verify`` gets distinct pairs
    and returns the similar ones, written to storage.  Not every similar pair
    has a link of its own: some are connected through others.

    ``shingle_sets`` gives the sets ``shingles`` for a table of keys: those in
    crowded bands that the first comparisons leave in several components.
    """
    links, _, rest = _search(signed, verify, shingle_sets, similarity)
    return links if rest is None else links.union(rest)


def similar_components(signed: DataFrame, verify: Callable[[DataFrame], DataFrame],
                       shingle_sets: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """``node`` and ``component`` of all items that ``similar_links`` connects with another."""
    links, linked, rest = _search(signed, verify, shingle_sets, similarity)
    return connected_components(links) if rest is None else merge_components(linked, rest)

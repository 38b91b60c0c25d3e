"""Object lineage across dataset versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.config import SOURCE_VERSION, TARGET_VERSION
from perivox.operators.nearest import nearest
from perivox.session import materialize

# More distinct versions than this means the lineage table is not a version
# history; the traversal needs at most one step per version.
MAX_VERSIONS = 10_000


def lineage_edges(lineage: DataFrame) -> DataFrame:
    """Distinct edges (source id, source version) -> (id, version)."""
    return lineage.select("source_root_id", "source_version", "root_id", "version").distinct()


def resolve_lineage_chains(lineage: DataFrame, source_version: int = SOURCE_VERSION,
                           target_version: int = TARGET_VERSION) -> DataFrame:
    """Descendants at ``target_version`` of every id that is a source at ``source_version``.

    Breadth-first over the edges, one join per step; the number of steps is
    bounded by the number of versions between the two, read from the table.
    ``n_hops`` is the fewest edges on a path.
    """
    edges = lineage_edges(lineage).where(
        (F.col("source_version") >= source_version) & (F.col("version") <= target_version))
    versions = [r[0] for r in edges.select("version").distinct().limit(MAX_VERSIONS + 1).collect()]
    if len(versions) > MAX_VERSIONS:
        raise ValueError("too many versions in the lineage table")
    steps = sum(1 for v in versions if source_version < v <= target_version)
    frontier = (edges.where(F.col("source_version") == source_version)
                .select(F.col("source_root_id").alias("start"), F.col("root_id").alias("node"),
                        F.col("version").alias("ver"), F.lit(1).alias("n_hops")))
    reached = []
    nxt = edges.select(F.col("source_root_id").alias("node"), F.col("source_version").alias("ver"),
                       F.col("root_id").alias("to_node"), F.col("version").alias("to_ver"))
    for _ in range(max(steps, 1)):
        reached.append(frontier.where(F.col("ver") == target_version))
        frontier = (frontier.where(F.col("ver") < target_version)
                    .join(nxt, ["node", "ver"])
                    .groupBy("start", F.col("to_node").alias("node"), F.col("to_ver").alias("ver"))
                    .agg(F.min(F.col("n_hops") + 1).alias("n_hops")))
    reached.append(frontier.where(F.col("ver") == target_version))
    out = reached[0]
    for r in reached[1:]:
        out = out.unionByName(r)
    return (out.groupBy(F.col("start").alias("source_root_id"), F.col("node").alias("root_id"))
            .agg(F.min("n_hops").cast("int").alias("n_hops")))


def lineage_map(lineage: DataFrame, descendants: DataFrame,
                source_version: int = SOURCE_VERSION) -> DataFrame:
    """``source_root_id -> mapped_root_id`` for ids that have lineage rows.

    An id with rows at ``source_version`` but no descendant maps to NULL;
    ids without rows are absent (they map to themselves).
    """
    sources = (lineage.where(F.col("source_version") == source_version)
               .select("source_root_id").distinct())
    mapped = descendants.select("source_root_id", F.col("root_id").alias("mapped_root_id"))
    dead = (sources.join(mapped, "source_root_id", "left_anti")
            .withColumn("mapped_root_id", F.lit(None).cast("long")))
    return mapped.unionByName(dead)


def _point_sources(points: DataFrame) -> DataFrame:
    return (points.where(F.col("source_root_id").isNotNull())
            .select("point_id", "source_root_id", "root_id").dropDuplicates(["point_id"]))


def remap_point_roots(points: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each point's version-943 id mapped to its current objects.

    A split object gives its points to every descendant; an id without
    lineage rows maps to itself.
    """
    mapped = F.when(F.col("mapping_hit").isNull(), F.col("source_root_id")).otherwise(
        F.col("mapped_root_id"))
    return (_point_sources(points)
            .join(mapping.withColumn("mapping_hit", F.lit(True)), "source_root_id", "left")
            .withColumn("mapped_root_id", mapped)
            .where(F.col("mapped_root_id").isNotNull())
            .select("point_id", "source_root_id", "mapped_root_id",
                    (F.col("mapped_root_id") == F.col("root_id")).alias("matches_given")))


def lineage_consistency(points: DataFrame, mapping: DataFrame) -> DataFrame:
    """Points whose current id is not among the descendants of their 943 id."""
    mapped = F.when(F.col("mapping_hit").isNull(), F.col("source_root_id")).otherwise(
        F.col("mapped_root_id"))
    rows = (_point_sources(points)
            .join(mapping.withColumn("mapping_hit", F.lit(True)), "source_root_id", "left")
            .withColumn("mapped_root_id", mapped))
    return (rows.groupBy("point_id", "source_root_id", "root_id")
            .agg(F.count("mapped_root_id").alias("n_descendants"),
                 F.max(F.coalesce(F.col("mapped_root_id") == F.col("root_id"), F.lit(False)))
                 .alias("__any"))
            .where(~F.col("__any"))
            .select("point_id", "source_root_id", "root_id", "n_descendants"))


def remap_points(points: DataFrame, mapping: DataFrame) -> DataFrame:
    """Points with ``root_id`` replaced by their current object ids.

    For embeddings indexed by older object ids: merged objects pool their
    points; a split object's points go to every descendant, so ``root_id``
    then joins the point key.  Points without a recorded old id keep their
    ``root_id``.
    """
    mapped = F.when(F.col("mapping_hit").isNull(), F.col("source_root_id")).otherwise(
        F.col("mapped_root_id"))
    with_old = points.where(F.col("source_root_id").isNotNull())
    without = points.where(F.col("source_root_id").isNull())
    remapped = (with_old.join(mapping.withColumn("mapping_hit", F.lit(True)),
                              "source_root_id", "left")
                .withColumn("root_id", mapped)
                .where(F.col("root_id").isNotNull())
                .select(*points.columns))
    return remapped.unionByName(without)


def settle_points(points: DataFrame, mapping: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each point's old object id brought to one current object.

    Unlike :func:`remap_point_roots`, a point of a split object goes to a
    single descendant: the one that owns the chunk nearest to the point, ties
    to the lowest chunk id.  It is NULL without descendants, and for a split
    object if the point has no position or no descendant has a located chunk.
    """
    descendants = mapping.groupBy("source_root_id").agg(
        F.count("mapped_root_id").alias("known"), F.min("mapped_root_id").alias("only"))
    sources = (points.where(F.col("source_root_id").isNotNull()).dropDuplicates(["point_id"])
               .select("point_id", "source_root_id", "x", "y", "z")
               .join(descendants, "source_root_id", "left")
               .withColumns({"n_descendants": F.coalesce("known", F.lit(1)).cast("long"),
                             "only": F.when(F.col("known").isNull(), F.col("source_root_id"))
                             .otherwise(F.col("only"))}))
    sources = materialize(sources, "point-descendants")
    split = descendants.where(F.col("known") > 1).select("source_root_id")
    owned = (mapping.join(split, "source_root_id", "left_semi")
             .join(chunks.select(F.col("root_id").alias("mapped_root_id"), "level2_id", "x", "y", "z"),
                   "mapped_root_id"))
    # Old objects are the groups of the search, so a point is not copied to every descendant.
    found = nearest(sources.where(F.col("n_descendants") > 1).select(
        "point_id", "source_root_id", "n_descendants", "x", "y", "z"),
        owned, "point_id", "level2_id", keys=["source_root_id"])
    owners = chunks.select("level2_id", F.col("root_id").alias("settled_root_id")).dropDuplicates(["level2_id"])
    columns = ["point_id", "source_root_id", "n_descendants", "settled_root_id"]
    return (found.join(owners, "level2_id", "left").select(*columns)
            .unionByName(sources.where(F.col("n_descendants") <= 1)
                         .withColumnRenamed("only", "settled_root_id").select(*columns)))

"""Lineage jobs: chains across versions and remapping of point object ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perivox.operators import lineage as L
from perivox.sources.tables import Tables


def resolve_lineage_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Version-1078 descendants of every version-943 source id, with hop counts."""
    return L.resolve_lineage_chains(Tables(spark, folder).lineage)


def _mapping(t: Tables) -> DataFrame:
    return L.lineage_map(t.lineage, L.resolve_lineage_chains(t.lineage))


def remap_point_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's version-943 object id mapped to its current objects."""
    t = Tables(spark, folder)
    return L.remap_point_roots(t.points, _mapping(t))


def lineage_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose current id is not a descendant of their version-943 id."""
    t = Tables(spark, folder)
    return L.lineage_consistency(t.points, _mapping(t))


def settle_point_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's version-943 object id brought to the one current object nearest to it."""
    t = Tables(spark, folder)
    return L.settle_points(t.points, _mapping(t), t.chunks)


RESOLVE_LINEAGE_CHAINS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT source_root_id, source_version, root_id, version FROM lineage
  WHERE source_version >= 943 AND version <= 1078),
walk(start, node, ver, n_hops) AS (
  SELECT source_root_id, root_id, version, 1 FROM edges WHERE source_version = 943
  UNION
  SELECT w.start, e.root_id, e.version, w.n_hops + 1
  FROM walk w JOIN edges e ON e.source_root_id = w.node AND e.source_version = w.ver
  WHERE w.ver < 1078)
SELECT start AS source_root_id, node AS root_id, min(n_hops)::INTEGER AS n_hops
FROM walk WHERE ver = 1078 GROUP BY start, node"""

_POINT_MAPPING_CTE = """
chains AS (""" + RESOLVE_LINEAGE_CHAINS_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1) + """),
pts AS (
  SELECT DISTINCT ON (point_id) point_id, source_root_id, root_id FROM points
  WHERE source_root_id IS NOT NULL),
has943 AS (SELECT DISTINCT source_root_id FROM lineage WHERE source_version = 943),
mapped AS (
  SELECT p.point_id, p.source_root_id, p.root_id, c.root_id AS mapped_root_id
  FROM pts p JOIN chains c ON c.source_root_id = p.source_root_id
  UNION ALL
  SELECT p.point_id, p.source_root_id, p.root_id, p.source_root_id
  FROM pts p WHERE p.source_root_id NOT IN (SELECT source_root_id FROM has943))"""

REMAP_POINT_ROOTS_SQL = "WITH " + _POINT_MAPPING_CTE + """
SELECT point_id, source_root_id, mapped_root_id, mapped_root_id = root_id AS matches_given
FROM mapped"""

LINEAGE_CONSISTENCY_CHECK_SQL = "WITH " + _POINT_MAPPING_CTE + """
SELECT p.point_id, p.source_root_id, p.root_id, count(m.mapped_root_id) AS n_descendants
FROM pts p LEFT JOIN mapped m ON m.point_id = p.point_id
GROUP BY p.point_id, p.source_root_id, p.root_id
HAVING NOT coalesce(bool_or(m.mapped_root_id = p.root_id), false)"""


SETTLE_POINT_OBJECTS_SQL = "WITH " + _POINT_MAPPING_CTE + """,
counted AS (
  SELECT p.point_id, p.source_root_id, count(m.mapped_root_id) AS n_descendants,
         min(m.mapped_root_id) AS only_root_id
  FROM pts p LEFT JOIN mapped m USING (point_id) GROUP BY p.point_id, p.source_root_id),
places AS (SELECT DISTINCT ON (point_id) point_id, x, y, z FROM points),
closest AS (
  SELECT DISTINCT ON (c.point_id) c.point_id, k.root_id
  FROM counted c JOIN mapped m USING (point_id) JOIN places p USING (point_id)
  JOIN chunks k ON k.root_id = m.mapped_root_id
  WHERE n_descendants > 1 AND p.x + p.y + p.z IS NOT NULL AND k.x + k.y + k.z IS NOT NULL
  ORDER BY c.point_id, (p.x - k.x) * (p.x - k.x) + (p.y - k.y) * (p.y - k.y) + (p.z - k.z) * (p.z - k.z),
           k.level2_id)
SELECT point_id, source_root_id, n_descendants,
       CASE WHEN n_descendants > 1 THEN root_id ELSE only_root_id END AS settled_root_id
FROM counted LEFT JOIN closest USING (point_id)"""

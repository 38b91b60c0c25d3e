"""Review jobs: ancestry, node rollup, caps, samples and property documents."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.config import PROPERTY_NODE_CAP, REVIEW_SAMPLE_SIZE
from perivox.operators import hierarchy as H
from perivox.operators import review as R
from perivox.plans.extraction import (
    BOX_CHUNKS_CTE,
    CHUNK_FEATURES_CTE,
    MODEL_CLASSES,
    FeatureExtraction,
    argmax_sql,
    quote_ident,
)
from perivox.session import materialize
from perivox.sources.tables import Tables


class ReviewTables:
    """Node rollup and review tables on top of one feature extraction."""

    def __init__(self, extraction: FeatureExtraction, hierarchy: DataFrame):
        self.extraction = extraction
        self.hierarchy = hierarchy

    @classmethod
    def from_tables(cls, tables: Tables, **kwargs) -> "ReviewTables":
        return cls(FeatureExtraction.from_tables(tables, **kwargs), tables.hierarchy)

    @cached_property
    def node_summary(self) -> DataFrame:
        return H.rollup_hierarchy(self.extraction.chunk_features, self.hierarchy,
                                  self.extraction.classes)

    @cached_property
    def ranked_nodes(self) -> DataFrame:
        """The node summary written once, for tables that read it repeatedly."""
        return materialize(self.node_summary, "node-summary")

    @cached_property
    def chunk_ancestors(self) -> DataFrame:
        return H.chunk_ancestors(self.extraction.box_chunks, self.hierarchy)

    def capped(self, n: int = PROPERTY_NODE_CAP) -> DataFrame:
        return R.cap_per_label(self.ranked_nodes, n)

    def property_documents(self, n: int = PROPERTY_NODE_CAP) -> DataFrame:
        return R.segment_properties(self.capped(n), self.extraction.classes)

    def samples(self, n: int = REVIEW_SAMPLE_SIZE, level: str = "level6") -> DataFrame:
        return R.sample_per_label(self.node_summary, n, level)

    def label_consistency(self) -> DataFrame:
        """Agreement of each labelled level-6 node with its chunks' labels."""
        chunks = H.attach_hierarchy(
            self.extraction.chunk_features.select("box_id", "level2_id", "pred_label"),
            self.hierarchy)
        nodes = (self.node_summary.where((F.col("level") == "level6") & F.col("label").isNotNull())
                 .select("box_id", F.col("node_id").alias("level6_id"), "label"))
        return (chunks.join(nodes, ["box_id", "level6_id"])
                .groupBy("box_id", "level6_id", "label")
                .agg(F.count("pred_label").alias("n_labelled"),
                     F.count_if(F.col("pred_label") == F.col("label")).alias("n_agree"))
                .withColumn("agreement", F.col("n_agree") / F.col("n_labelled")))

    def level_totals(self) -> DataFrame:
        return (self.node_summary.groupBy("box_id", "level")
                .agg(F.sum("size_nm3").alias("total_size_nm3"),
                     F.sum("n_embedding_pts").cast("long").alias("total_n_embedding_pts"),
                     F.sum("n_level2").cast("long").alias("total_n_level2")))


def _review(spark: SparkSession, folder: str) -> ReviewTables:
    return ReviewTables.from_tables(Tables(spark, folder))


def chunk_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Each box chunk with its object, level-6 and level-4 ancestors."""
    return _review(spark, folder).chunk_ancestors


def chunks_missing_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct chunks without an ancestry row."""
    t = Tables(spark, folder)
    return H.chunks_missing_ancestry(t.chunks, t.hierarchy)


def review_node_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per box: object, level-6 and level-4 nodes with sums, means, label, rank."""
    return _review(spark, folder).node_summary


def select_nodes(spark: SparkSession, folder: str, level: str = "level6",
                 label: str = "glia") -> DataFrame:
    """Review nodes of one level and label (level-6 glia by default)."""
    return R.select_nodes(_review(spark, folder).node_summary, level, label).select(
        "box_id", "node_id", "size_nm3", "node_rank")


def level6_label_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """How often chunks agree with the label of their level-6 node."""
    return _review(spark, folder).label_consistency()


def level_totals_per_box(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, point and chunk totals per box and rollup level."""
    return _review(spark, folder).level_totals()


def review_level6_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 200 sampled level-6 nodes per box and label, with display colours."""
    return _review(spark, folder).samples()


def property_document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Segment-property document per box and label over the capped nodes."""
    return _review(spark, folder).property_documents()


# SQL statements of the results (DuckDB), built on the brute-force extraction SQL.
NODES_CTE = CHUNK_FEATURES_CTE + """,
h AS (SELECT DISTINCT ON (level2_id) level2_id, level4_id, level6_id FROM hierarchy),
cl AS (SELECT c.*, h.level4_id, h.level6_id FROM chunk_features c LEFT JOIN h USING (level2_id)),
levels AS (
  SELECT box_id, 'root' AS level, 0 AS level_order, root_id AS node_id, * EXCLUDE (box_id)
  FROM cl
  UNION ALL
  SELECT box_id, 'level6', 1, level6_id, * EXCLUDE (box_id) FROM cl WHERE level6_id IS NOT NULL
  UNION ALL
  SELECT box_id, 'level4', 2, level4_id, * EXCLUDE (box_id) FROM cl WHERE level4_id IS NOT NULL),
nodes AS (
  SELECT box_id, level, level_order, node_id,
         coalesce(sum(size_nm3), 0)::DOUBLE AS size_nm3,
         coalesce(sum(n_embedding_pts), 0)::BIGINT AS n_embedding_pts,
         count(*) AS n_level2,
         """ + ", ".join(f"avg({quote_ident(c + '_posterior')}) AS {quote_ident(c + '_posterior')}"
                         for c in MODEL_CLASSES) + """
  FROM levels GROUP BY box_id, level, level_order, node_id),
ranked AS (
  SELECT *, """ + argmax_sql([quote_ident(c + "_posterior") for c in MODEL_CLASSES], MODEL_CLASSES) + """
         AS label,
         row_number() OVER (PARTITION BY box_id ORDER BY level_order, size_nm3 DESC, node_id)
           AS node_rank
  FROM nodes)"""

CHUNK_ANCESTORS_SQL = "WITH " + BOX_CHUNKS_CTE + """,
h AS (SELECT DISTINCT ON (level2_id) level2_id, level4_id, level6_id FROM hierarchy)
SELECT c.box_id, c.root_id, h.level6_id, h.level4_id, c.level2_id
FROM box_chunks c LEFT JOIN h ON h.level2_id = c.level2_id"""

CHUNKS_MISSING_ANCESTRY_SQL = """
SELECT DISTINCT ON (level2_id) level2_id, root_id FROM chunks
WHERE level2_id NOT IN (SELECT level2_id FROM hierarchy)"""

SELECT_NODES_SQL = "WITH " + NODES_CTE + """
SELECT box_id, node_id, size_nm3, node_rank::INTEGER AS node_rank FROM ranked
WHERE level = 'level6' AND label = 'glia'"""

LEVEL_TOTALS_PER_BOX_SQL = "WITH " + NODES_CTE + """
SELECT box_id, level, sum(size_nm3) AS total_size_nm3,
       sum(n_embedding_pts)::BIGINT AS total_n_embedding_pts, sum(n_level2)::BIGINT AS total_n_level2
FROM nodes GROUP BY box_id, level"""

LEVEL6_LABEL_CONSISTENCY_SQL = "WITH " + NODES_CTE + """
SELECT r.box_id, r.node_id AS level6_id, r.label, count(cl.pred_label) AS n_labelled,
       count(*) FILTER (WHERE cl.pred_label = r.label) AS n_agree,
       count(*) FILTER (WHERE cl.pred_label = r.label) / count(cl.pred_label) AS agreement
FROM ranked r JOIN cl ON cl.box_id = r.box_id AND cl.level6_id = r.node_id
WHERE r.level = 'level6' AND r.label IS NOT NULL
GROUP BY r.box_id, r.node_id, r.label"""

"""Feature extraction over all boxes in one plan.

Steps: snap the boxes, select each box's target points and the chunks of the
objects that returned points, score the points, assign every point to the
nearest chunk of its object in the same box, pool the posteriors of points
within the threshold per chunk and label the chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.config import DEFAULT_RESOLUTION, EMBEDDING_COMPONENTS, POOLING_THRESHOLD_NM
from perivox.functions.labels import posterior_column
from perivox.functions.scoring import LinearModel
from perivox.operators.boxes import box_grid, snap_boxes
from perivox.operators.nearest import nearest
from perivox.operators.pooling import attach_chunk_predictions, pool_posteriors, root_summary_from_counts
from perivox.operators.selection import box_chunks, box_points, chunks_in_boxes_of, found_roots
from perivox.sources.tables import Tables


BOX_BOUND_HINTS = [f"b_{a}_{s}" for s in ("min", "max") for a in "xyz"]


class FeatureExtraction:
    """The extraction of one set of input tables; stages are built on demand.

    ``point_features``: one row per (box_id, point_id) with its nearest chunk
    ``level2_id``, ``distance_to_level2`` (NULL when the object has no chunk
    in the box), the class posteriors and ``pred_label``.
    ``chunk_features``: one row per (box_id, level2_id) box chunk with
    ``n_embedding_pts`` and posterior means of the points within the
    threshold, and the pooled ``pred_label``.
    """

    def __init__(self, boxes: DataFrame, targets: DataFrame, points: DataFrame,
                 chunks: DataFrame, model: DataFrame | LinearModel,
                 resolution: Sequence[float] = DEFAULT_RESOLUTION,
                 threshold_nm: float = POOLING_THRESHOLD_NM,
                 components: int = EMBEDDING_COMPONENTS,
                 keep_embedding: bool = False, closed: bool = False,
                 cell_edge_nm: float | None = None):
        self.boxes = boxes
        self.targets = targets
        self.points = points
        self.chunks = chunks
        self._model = model
        self.resolution = tuple(resolution)
        self.threshold_nm = float(threshold_nm)
        self.components = components
        self.keep_embedding = keep_embedding
        self.closed = closed
        self.cell_edge_nm = float(cell_edge_nm or threshold_nm)

    @classmethod
    def from_tables(cls, tables: Tables, remap_lineage: bool = False,
                    **kwargs) -> "FeatureExtraction":
        """Extraction over a folder of tables.

        With ``remap_lineage`` the points' object ids are first mapped from
        the embeddings' dataset version to the current one via ``lineage``.
        """
        points = tables.points
        if remap_lineage:
            from perivox.operators.lineage import lineage_map, remap_points, \
                resolve_lineage_chains
            mapping = lineage_map(tables.lineage, resolve_lineage_chains(tables.lineage))
            points = remap_points(points, mapping)
        return cls(tables.boxes, tables.targets, points, tables.chunks, tables.model, **kwargs)

    @cached_property
    def model(self) -> LinearModel:
        if isinstance(self._model, LinearModel):
            return self._model
        return LinearModel.from_table(self._model)

    def with_tables(self, **tables: DataFrame) -> "FeatureExtraction":
        """An extraction with the same settings, in which the named tables are others."""
        given = {name: getattr(self, name) for name in ("boxes", "targets", "points", "chunks")}
        return FeatureExtraction(
            **{**given, **tables}, model=self.model, resolution=self.resolution,
            threshold_nm=self.threshold_nm, components=self.components,
            keep_embedding=self.keep_embedding, closed=self.closed, cell_edge_nm=self.cell_edge_nm)

    @property
    def classes(self) -> tuple[str, ...]:
        return self.model.classes

    @property
    def posterior_columns(self) -> list[str]:
        return [posterior_column(c) for c in self.classes]

    @cached_property
    def snapped(self) -> DataFrame:
        return snap_boxes(self.boxes, self.resolution)

    @cached_property
    def grid(self):
        return box_grid(self.snapped)

    def box_points(self, scored: bool = False, keep_bounds: bool = False,
                   deduplicate: bool = True) -> DataFrame:
        """Box points, optionally scored (unscored ones keep the embedding)."""
        if scored:
            return box_points(self.points, self.targets, self.grid, self.model,
                              self.components, self.keep_embedding, self.closed, keep_bounds,
                              deduplicate)
        return box_points(self.points, self.targets, self.grid, None,
                          self.components, True, self.closed, keep_bounds, deduplicate)

    def match_chunks(self, pts: DataFrame) -> DataFrame:
        """Nearest box chunk of each box point's own object (NULL if none).

        The box bounds enclose every candidate chunk of a point, which lets
        the search stop without a per-object bounds join.
        """
        return nearest(pts, self.target_chunks, "point_id", "level2_id",
                       keys=("box_id", "root_id"), distance_col="distance_to_level2",
                       initial_edge=self.cell_edge_nm, search_bounds=BOX_BOUND_HINTS)

    @cached_property
    def target_chunks(self) -> DataFrame:
        """Box chunks of every target object, with or without box points.

        The candidates of the nearest-chunk search: an object without box
        points has no point to match, so the result equals a search over
        ``box_chunks`` while the points are scanned only once.
        """
        return chunks_in_boxes_of(self.chunks, self.targets, self.grid, self.closed)

    @cached_property
    def found_roots(self) -> DataFrame:
        """Objects with box points.

        Once ``point_features`` exists (it is written to the checkpoint
        folder), the objects are read from it instead of scanning the points
        again.
        """
        if "point_features" in self.__dict__:
            return found_roots(self.point_features)
        return found_roots(self.box_points(deduplicate=False).drop("embedding"))

    @cached_property
    def box_chunks(self) -> DataFrame:
        """Chunks in each box of the objects with box points there."""
        if "point_features" in self.__dict__:
            return self.target_chunks.join(self.found_roots, ["box_id", "root_id"], "left_semi")
        return box_chunks(self.chunks, self.found_roots, self.grid, self.closed)

    @cached_property
    def point_features(self) -> DataFrame:
        # The nearest-chunk search collapses repeated point rows itself.
        matched = self.match_chunks(self.box_points(scored=True, keep_bounds=True,
                                                    deduplicate=False))
        cols = ["box_id", "point_id", "root_id", "x", "y", "z"]
        if self.keep_embedding:
            cols.append("embedding")
        return matched.select(*cols, "level2_id", "distance_to_level2",
                              *self.posterior_columns, "pred_label")

    @property
    def point_distances(self) -> DataFrame:
        """Each box point with its nearest chunk and the distance to it, without scores."""
        pts = self.box_points(keep_bounds=True, deduplicate=False).drop("embedding")
        return self.match_chunks(pts).select(
            "box_id", "point_id", "root_id", "level2_id", "distance_to_level2")

    @cached_property
    def pooled(self) -> DataFrame:
        return pool_posteriors(self.point_features, self.classes, self.threshold_nm)

    @cached_property
    def chunk_features(self) -> DataFrame:
        self.point_features
        return attach_chunk_predictions(self.box_chunks, self.pooled).select(
            "box_id", "root_id", "level2_id", "x", "y", "z", "size_nm3", "area_nm2",
            "n_embedding_pts", *self.posterior_columns, "pred_label")

    @cached_property
    def root_summary(self) -> DataFrame:
        # Objects with box points and their point counts come from one
        # aggregation, so the points are scanned once for both.
        counts = (self.box_points(scored=False).drop("embedding")
                  .groupBy("box_id", "root_id").agg(F.count(F.lit(1)).alias("n_embedding_pts")))
        return root_summary_from_counts(self.target_chunks, counts)


def _extraction(spark: SparkSession, folder: str, **kwargs) -> FeatureExtraction:
    return FeatureExtraction.from_tables(Tables(spark, folder), **kwargs)


def extract_point_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scored box points with their nearest chunk, embeddings included."""
    return _extraction(spark, folder, keep_embedding=True).point_features


def extract_chunk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Box chunks with pooled point counts, posterior means and labels."""
    return _extraction(spark, folder).chunk_features


def points_in_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding points of each box's targets inside the snapped box."""
    return _extraction(spark, folder).box_points(scored=False)


def chunks_in_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks inside each box, for target objects that returned points there."""
    return _extraction(spark, folder).box_chunks


def found_roots_per_box(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct objects with at least one box point, per box."""
    return _extraction(spark, folder).found_roots


def nearest_chunk_per_point(spark: SparkSession, folder: str) -> DataFrame:
    """Each box point's nearest chunk of its own object in the same box."""
    return _extraction(spark, folder).point_distances


def root_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per box and object with box chunks: volume, chunk and point counts."""
    return _extraction(spark, folder).root_summary


def score_points(spark: SparkSession, folder: str) -> DataFrame:
    """Posteriors and predicted label of every distinct point with a valid embedding."""
    from perivox.functions.scoring import score, valid_embedding
    tables = Tables(spark, folder)
    model = LinearModel.from_table(tables.model)
    pts = (tables.points.where(valid_embedding("embedding", model.components))
           .dropDuplicates(["point_id"]).select("point_id", "root_id", "embedding"))
    return score(pts, model, keep_embedding=False)


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB, over views named after the input tables).  Brute
# force on purpose: a nearest chunk is picked from every chunk of the object
# in the box, which states the result without the grid search.
# ---------------------------------------------------------------------------

# Classes of the model table in class_index order, for the per-class columns.
MODEL_CLASSES = ("axon", "dendrite", "glia", "perivascular", "soma", "thick/myelin")


def quote_ident(name: str) -> str:
    return '"' + name + '"'


def argmax_sql(cols: Sequence[str], classes: Sequence[str]) -> str:
    """CASE expression: class of the largest column, the first one on a tie."""
    whens = []
    for i, ci in enumerate(cols):
        conds = [f"{ci} > {cj}" for cj in cols[:i]] + [f"{ci} >= {cj}" for cj in cols[i + 1:]]
        whens.append(f"WHEN {' AND '.join(conds)} THEN '{classes[i]}'")
    return "CASE " + " ".join(whens) + " END"


POSTERIOR_COLUMNS_SQL = ", ".join(quote_ident(f"{c}_posterior") for c in MODEL_CLASSES)

SNAPPED_BOXES_CTE = """
snapped_boxes AS (
  SELECT box_id, box_name,
         trunc(x_min / 8.0) * 8.0 AS x_min, trunc(y_min / 8.0) * 8.0 AS y_min,
         trunc(z_min / 40.0) * 40.0 AS z_min,
         trunc(x_max / 8.0) * 8.0 AS x_max, trunc(y_max / 8.0) * 8.0 AS y_max,
         trunc(z_max / 40.0) * 40.0 AS z_max
  FROM boxes)"""

BOX_POINTS_CTE = SNAPPED_BOXES_CTE + """,
valid_points AS (
  SELECT DISTINCT ON (point_id) point_id, root_id, x, y, z, embedding FROM points
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding, lambda e: isnan(e)))),
box_points AS (
  SELECT b.box_id, p.point_id, p.root_id, p.x, p.y, p.z, p.embedding
  FROM valid_points p JOIN snapped_boxes b
    ON p.x >= b.x_min AND p.x < b.x_max AND p.y >= b.y_min AND p.y < b.y_max
   AND p.z >= b.z_min AND p.z < b.z_max
  WHERE EXISTS (SELECT 1 FROM targets t WHERE t.box_id = b.box_id AND t.root_id = p.root_id)),
found_roots AS (SELECT DISTINCT box_id, root_id FROM box_points)"""

BOX_CHUNKS_CTE = BOX_POINTS_CTE + """,
box_chunks AS (
  SELECT DISTINCT b.box_id, c.root_id, c.level2_id, c.x, c.y, c.z, c.size_nm3, c.area_nm2
  FROM chunks c JOIN snapped_boxes b
    ON c.x >= b.x_min AND c.x < b.x_max AND c.y >= b.y_min AND c.y < b.y_max
   AND c.z >= b.z_min AND c.z < b.z_max
  WHERE EXISTS (SELECT 1 FROM found_roots f WHERE f.box_id = b.box_id AND f.root_id = c.root_id))"""

NEAREST_CTE = BOX_CHUNKS_CTE + """,
nearest_pairs AS (
  SELECT p.box_id, p.point_id, c.level2_id,
         (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) + (p.z - c.z) * (p.z - c.z) AS d2
  FROM box_points p JOIN box_chunks c ON p.box_id = c.box_id AND p.root_id = c.root_id),
nearest AS (
  SELECT box_id, point_id, level2_id, sqrt(d2) AS distance_to_level2 FROM (
    SELECT *, row_number() OVER (PARTITION BY box_id, point_id ORDER BY d2, level2_id) AS rn
    FROM nearest_pairs) WHERE rn = 1)"""

SCORED_POINTS_CTE = """
point_logits AS (
  SELECT p.point_id, m.class_index, m.class,
         m.intercept + list_inner_product(list_transform(p.embedding, lambda e: e::DOUBLE),
                                          m.weights) AS z
  FROM valid_points p CROSS JOIN model m),
point_shifted AS (
  SELECT *, z - max(z) OVER (PARTITION BY point_id) AS s FROM point_logits),
point_probs AS (
  SELECT point_id, class_index, class, exp(s) / sum(exp(s)) OVER (PARTITION BY point_id) AS p
  FROM point_shifted),
scored_points AS (
  SELECT point_id, """ + ", ".join(
    f"max(CASE WHEN class = '{c}' THEN p END) AS {quote_ident(c + '_posterior')}" for c in MODEL_CLASSES) + """,
         arg_min(class, struct_pack(neg := -p, idx := class_index)) AS pred_label
  FROM point_probs GROUP BY point_id)"""

POINT_FEATURES_CTE = NEAREST_CTE + "," + SCORED_POINTS_CTE + """,
point_features AS (
  SELECT bp.box_id, bp.point_id, bp.root_id, bp.x, bp.y, bp.z, n.level2_id, n.distance_to_level2,
         """ + ", ".join("s." + quote_ident(c + "_posterior") for c in MODEL_CLASSES) + """, s.pred_label
  FROM box_points bp LEFT JOIN nearest n ON bp.box_id = n.box_id AND bp.point_id = n.point_id
  JOIN scored_points s ON s.point_id = bp.point_id)"""

CHUNK_FEATURES_CTE = POINT_FEATURES_CTE + """,
pooled AS (
  SELECT box_id, root_id, level2_id, count(*) AS n_embedding_pts, """ + ", ".join(
    f"avg({quote_ident(c + '_posterior')}) AS {quote_ident(c + '_posterior')}" for c in MODEL_CLASSES) + """
  FROM point_features WHERE distance_to_level2 <= 5000
  GROUP BY box_id, root_id, level2_id),
chunk_features AS (
  SELECT c.box_id, c.root_id, c.level2_id, c.x, c.y, c.z, c.size_nm3, c.area_nm2,
         p.n_embedding_pts, """ + ", ".join("p." + quote_ident(c + "_posterior") for c in MODEL_CLASSES) + """,
         """ + argmax_sql(["p." + quote_ident(c + "_posterior") for c in MODEL_CLASSES], MODEL_CLASSES) + """ AS pred_label
  FROM box_chunks c LEFT JOIN pooled p
    ON c.box_id = p.box_id AND c.root_id = p.root_id AND c.level2_id = p.level2_id)"""

POINTS_IN_BOXES_SQL = "WITH " + BOX_POINTS_CTE + """
SELECT box_id, point_id, root_id, x, y, z, embedding FROM box_points"""

CHUNKS_IN_BOXES_SQL = "WITH " + BOX_CHUNKS_CTE + """
SELECT box_id, root_id, level2_id, x, y, z, size_nm3, area_nm2 FROM box_chunks"""

FOUND_ROOTS_PER_BOX_SQL = "WITH " + BOX_POINTS_CTE + """
SELECT box_id, root_id FROM found_roots"""

NEAREST_CHUNK_PER_POINT_SQL = "WITH " + NEAREST_CTE + """
SELECT bp.box_id, bp.point_id, bp.root_id, n.level2_id, n.distance_to_level2
FROM box_points bp LEFT JOIN nearest n ON bp.box_id = n.box_id AND bp.point_id = n.point_id"""

EXTRACT_POINT_FEATURES_SQL = "WITH " + POINT_FEATURES_CTE + """
SELECT f.box_id, f.point_id, f.root_id, f.x, f.y, f.z, bp.embedding, f.level2_id,
       f.distance_to_level2, """ + POSTERIOR_COLUMNS_SQL + """, f.pred_label
FROM point_features f JOIN box_points bp ON bp.box_id = f.box_id AND bp.point_id = f.point_id"""

EXTRACT_CHUNK_FEATURES_SQL = "WITH " + CHUNK_FEATURES_CTE + """
SELECT * FROM chunk_features"""

ROOT_SUMMARY_SQL = "WITH " + BOX_CHUNKS_CTE + """
SELECT c.box_id, c.root_id, coalesce(sum(c.size_nm3), 0)::BIGINT AS approx_size_in_box,
       count(*) AS n_level2_ids,
       (SELECT count(*) FROM box_points p WHERE p.box_id = c.box_id AND p.root_id = c.root_id)
         AS n_embedding_pts
FROM box_chunks c GROUP BY c.box_id, c.root_id"""

SCORE_POINTS_SQL = "WITH " + BOX_POINTS_CTE + "," + SCORED_POINTS_CTE + """
SELECT v.point_id, v.root_id, """ + POSTERIOR_COLUMNS_SQL + """, s.pred_label
FROM valid_points v JOIN scored_points s ON s.point_id = v.point_id"""

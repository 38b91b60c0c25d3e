"""Review tables over the node rollup: caps, samples, property documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perivox.config import PROPERTY_NODE_CAP, REVIEW_SAMPLE_SIZE, SAMPLE_SEED
from perivox.functions.labels import label_color, posterior_column, unit_hash
from perivox.operators.ranking import split_row_number


def select_nodes(nodes: DataFrame, level: str, label: str) -> DataFrame:
    """Nodes of one level and one label; a NULL label never matches."""
    return nodes.where((F.col("level") == F.lit(level)) & (F.col("label") == F.lit(label)))


def cap_per_label(nodes: DataFrame, n: int = PROPERTY_NODE_CAP) -> DataFrame:
    """The first ``n`` labelled nodes per box and label, in ``node_rank`` order.

    ``label_rank`` numbers them; NULL labels drop out.
    """
    labelled = nodes.where(F.col("label").isNotNull())
    ranked = split_row_number(labelled, ["box_id", "label"], [], "node_rank", False, [],
                              "label_rank")
    return ranked.where(F.col("label_rank") <= n)


def sample_per_label(nodes: DataFrame, n: int = REVIEW_SAMPLE_SIZE, level: str = "level6",
                     seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, available)`` nodes of ``level`` per box and label.

    Drawn without replacement by a seeded hash of the node, independent of
    its ``random`` value and stable across reruns.  ``row_number() <= n``
    lets Spark keep at most ``n`` rows per group before the shuffle.
    """
    pool = nodes.where((F.col("level") == F.lit(level)) & F.col("label").isNotNull())
    draw = unit_hash(seed, F.col("box_id"), F.col("node_id"))
    w = Window.partitionBy("box_id", "label").orderBy(draw, F.col("node_id"))
    return (pool.withColumn("__draw", F.row_number().over(w))
            .where(F.col("__draw") <= n)
            .select("box_id", "node_id", "label", label_color(F.col("label")).alias("color")))


def segment_properties(capped: DataFrame, classes: Sequence[str]) -> DataFrame:
    """One segment-property document (JSON) per box and label.

    Ids and display names are the node ids; tags are the level and label;
    numbers are the random value, volume, area, pooled points, chunk count
    and the class posteriors.  Each document holds at most the cap's nodes,
    so the per-group collection is bounded.
    """
    numbers = ["random", "size_nm3", "area_nm2", "n_embedding_pts", "n_level2"] + \
              [posterior_column(c) for c in classes]
    node = F.struct(F.col("label_rank").alias("rank"), F.col("node_id"), F.col("level"),
                    *[F.col(c).cast("double").alias(c) for c in numbers])
    grouped = (capped.groupBy("box_id", "label")
               .agg(F.array_sort(F.collect_list(node)).alias("nodes"),
                    F.array_sort(F.collect_set("level")).alias("levels")))
    tags = F.array_sort(F.array_union(F.col("levels"), F.array(F.col("label"))))
    ids = F.transform("nodes", lambda x: x["node_id"].cast("string"))
    tag_values = F.transform("nodes", lambda x: F.array(
        F.array_position(F.col("__tags"), x["level"]) - 1,
        F.array_position(F.col("__tags"), F.col("label")) - 1).cast("array<int>"))
    props = [
        F.struct(F.lit("label").alias("id"), F.lit("label").alias("type"),
                 ids.alias("values")),
        F.struct(F.lit("tags").alias("id"), F.lit("tags").alias("type"),
                 F.col("__tags").alias("tags"), tag_values.alias("values")),
    ]
    def field(name):
        return lambda x: x[name]

    numeric = [F.struct(F.lit(c).alias("id"), F.lit("number").alias("type"),
                        F.lit("float32").alias("data_type"),
                        F.transform("nodes", field(c)).alias("values"))
               for c in numbers]
    # Properties differ in shape, so each is serialised on its own and the
    # JSON fragments are joined into the document.
    doc = F.concat(
        F.lit('{"@type":"neuroglancer_segment_properties","inline":{"ids":'),
        F.to_json(ids), F.lit(',"properties":['),
        F.concat_ws(",", *[F.to_json(p) for p in props + numeric]),
        F.lit("]}}"))
    out = grouped.withColumn("__tags", tags).withColumn("document", doc)
    return out.select("box_id", "label", F.size("nodes").alias("n_nodes"), "document",
                      F.octet_length("document").alias("n_bytes"))

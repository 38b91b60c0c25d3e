"""Queue-driven extraction equals the batch extraction of the requested boxes."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from perivox.plans.extraction import FeatureExtraction
from perivox.sources.tables import REQUESTS_SCHEMA, Tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _requests(spark, rows, folder, i):
    t = datetime.datetime(2026, 3, 1, 12, 0, 0)
    df = spark.createDataFrame([(rid, box, t, t, 1) for rid, box in rows], REQUESTS_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))


def test_boxes_together_equal_boxes_alone(spark):
    tables = Tables(spark, data_dir("sf0.01"))
    together = FeatureExtraction.from_tables(tables).chunk_features
    ids = [r.box_id for r in together.select("box_id").distinct().orderBy("box_id").limit(3).collect()]
    for box in ids:
        alone = FeatureExtraction(tables.boxes.where(F.col("box_id") == box), tables.targets,
                                  tables.points, tables.chunks, tables.model).chunk_features
        assert_same_rows(alone.toPandas(), together.where(F.col("box_id") == box).toPandas(),
                         ["box_id", "level2_id"], rel=1e-12)

"""Result files of earlier runs: one headed CSV file per box and kind, all named ``.csv.gz``.

Some of these files are plain text all the same.  Spark picks the decoder by
the file's name, so both sorts are told apart by their first two bytes and
read side by side, the plain ones with a decoder that passes text through.
Either way the tasks stream the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perivox.sources.results import chunk_features_csv_schema, point_features_csv_schema

# File names: the box id, then the kind.
POINT_FILES = "*_segclr_features.csv.gz"
CHUNK_FILES = "*_level2_features.csv.gz"
GZIP_START = (0x1F, 0x8B)


def _pass_through(spark: SparkSession) -> dict[str, str]:
    """Options that make Spark read ``.gz`` files as they are."""
    codec = spark._jvm.org.apache.hadoop.io.compress.PassthroughCodec
    return {"io.compression.codecs": codec.CLASSNAME, codec.OPT_EXTENSION: ".gz"}


def _split_by_content(spark: SparkSession, folder: str, names: str) -> tuple[list[str], list[str]]:
    """Paths of the compressed and of the plain files whose names match.

    Two bytes of each file are read here; there is one file per box.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{names}")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    compressed, plain = [], []
    for status in store.globStatus(pattern) or []:
        stream = store.open(status.getPath())
        try:
            start = (stream.read(), stream.read())
        finally:
            stream.close()
        (compressed if start == GZIP_START else plain).append(status.getPath().toString())
    return compressed, plain


def _read(spark: SparkSession, folder: str, names: str, schema: T.StructType) -> DataFrame:
    """All rows of the matching files, with ``box_id`` from the file's name.

    A header that differs from the schema, or a value that does not fit it,
    raises an error instead of giving nulls.
    """
    rows = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("box_id", T.LongType())]))
    compressed, plain = _split_by_content(spark, folder, names)
    for paths, options in ((compressed, {}), (plain, _pass_through(spark))):
        if paths:
            found = (spark.read.schema(schema).options(header=True, enforceSchema=False, mode="FAILFAST", **options)
                     .csv(paths))
            number = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)_", 1)
            rows = rows.union(found.select(*[F.col(f"`{name}`") for name in schema.names], number.cast("long")))
    return rows


def _plain_names(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({name: name.replace("/", "_") for name in rows.columns})


def read_earlier_points(spark: SparkSession, folder: str, boxes: DataFrame, classes: Sequence[str],
                        components: int = 64) -> DataFrame:
    """Every row of the point files of a folder, with the embedding as one array.

    ``box_name`` comes from ``boxes`` and is null for a box that it lacks.
    """
    rows = _plain_names(_read(spark, folder, POINT_FILES, point_features_csv_schema(classes, components)))
    embedding = F.array(*[F.col(f"`{j}`") for j in range(components)]).alias("embedding")
    posteriors = [name for name in rows.columns if name.endswith("_posterior")]
    return rows.join(boxes.select("box_id", "box_name"), "box_id", "left").select(
        "box_id", "box_name", "root_id", "x", "y", "z", embedding, "level2_id", "distance_to_level2",
        *posteriors, "pred_label")


def read_earlier_chunks(spark: SparkSession, folder: str, boxes: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Every row of the chunk files of a folder, with whole point counts."""
    rows = _plain_names(_read(spark, folder, CHUNK_FILES, chunk_features_csv_schema(classes)))
    return (rows.withColumn("n_embedding_pts", F.col("n_embedding_pts").cast("long"))
            .join(boxes.select("box_id", "box_name"), "box_id", "left")
            .select("box_id", "box_name", *[name for name in rows.columns if name != "box_id"]))

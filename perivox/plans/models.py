"""Scoring with any fitted model, and the choice of how many embedding values to use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.functions.scoring import LinearModel, score_with_model
from perivox.plans.labels import training_rows
from perivox.plans.outputs import plain_names
from perivox.sources.tables import Tables

FOLDS = 5
COMPONENT_COUNTS = (8, 16, 32, 64)


class NearestMeans:
    """Classifier by distance to the mean embedding of each class.

    Posteriors are proportional to ``exp(-d2 / 2)``; a class without a mean
    (NaN) has posterior 0.
    """

    def __init__(self, means: np.ndarray):
        self.means = means

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        known = ~np.isnan(self.means).any(axis=1)
        result = np.zeros((len(x), len(self.means)))
        if not known.any():
            return np.full_like(result, np.nan)
        d2 = np.stack([((x - mean) ** 2).sum(axis=1) for mean in self.means[known]], axis=1)
        p = np.exp((d2.min(axis=1, keepdims=True) - d2) / 2)
        result[:, known] = p / p.sum(axis=1, keepdims=True)
        return result


def score_with_other_model(spark: SparkSession, folder: str) -> DataFrame:
    """Posteriors and label of every point by a model of class means, fitted on the manual labels."""
    tables = Tables(spark, folder)
    current = LinearModel.from_table(tables.model)
    n = current.components
    finite = F.forall("embedding", lambda v: F.abs(v) < float("inf"))
    sums = (training_rows(tables, current).where(finite).groupBy("label")
            .agg(F.array(*[F.avg(F.col("embedding")[j]) for j in range(n)]).alias("mean")))
    means = {row["label"]: row["mean"] for row in sums.collect()}  # one row per class
    model = NearestMeans(np.array([means.get(c, [np.nan] * n) for c in current.classes], dtype=float))
    points = (tables.points.where((F.size("embedding") == n) & F.forall("embedding", lambda v: v.isNotNull()))
              .select("point_id", "embedding"))
    # Scores are narrower than embeddings, so copies are dropped after scoring.
    scored = score_with_model(points, model, current.classes).drop("embedding")
    return plain_names(scored.dropDuplicates(["point_id"]))


def _moments(rows: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Per fold and class, the sum of the outer products of ``(1, embedding)``.

    It holds the row count, the sums and the products of all pairs of values:
    all that the fit needs, in a size that does not depend on the rows.
    """

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for frame in frames:
            for key, group in frame.groupby(["fold", "target"]):
                x = np.stack(group["embedding"].to_numpy()).astype(float)
                x = np.hstack([np.ones((len(x), 1)), x])
                sums[key] = sums.get(key, 0) + x.T @ x
        yield pd.DataFrame([(*key, m.ravel()) for key, m in sums.items()], columns=["fold", "target", "sums"])

    parts = rows.select("fold", "target", "embedding").mapInPandas(
        work, "fold int, target int, sums array<double>")
    total = (parts.select("fold", "target", F.posexplode("sums").alias("at", "value"))
             .groupBy("fold", "target", "at").agg(F.sum("value").alias("value")).toPandas())
    result = {}
    for key, group in total.groupby(["fold", "target"]):
        side = int(len(group) ** 0.5)
        result[key] = group.sort_values("at")["value"].to_numpy().reshape(side, side)
    return result


def linear_discriminant(moments: dict[int, np.ndarray], n: int, classes: int) -> np.ndarray:
    """Intercept and weights per class, from each class's moments of the first ``n`` values.

    The posteriors of normal classes with one shared covariance are a softmax
    of linear scores.  A class without rows is never predicted.
    """
    weights = np.zeros((classes, n + 1))
    weights[:, 0] = -np.inf
    if not moments:
        return weights
    total = sum(m[0, 0] for m in moments.values())
    means = {c: m[0, 1:n + 1] / m[0, 0] for c, m in moments.items()}
    within = sum(m[1:n + 1, 1:n + 1] - m[0, 0] * np.outer(means[c], means[c]) for c, m in moments.items())
    shared = within / total
    # With few rows the covariance is drawn towards equal variances without correlation.
    few = n / (n + total)
    shared = (1 - few) * shared + few * max(np.trace(shared) / n, 1e-9) * np.eye(n)
    for c, m in moments.items():
        slope = np.linalg.solve(shared, means[c])
        weights[c] = [np.log(m[0, 0] / total) - means[c] @ slope / 2, *slope]
    return weights


def choose_component_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated accuracy of a linear classifier on the first 8, 16, 32 and 64 embedding values.

    Objects, not points, are dealt to the folds.  Two passes over the labelled
    points fit and test all folds and counts together.
    """
    tables = Tables(spark, folder)
    current = LinearModel.from_table(tables.model)
    position = F.array_position(F.array(*map(F.lit, current.classes)), F.col("label")) - 1
    rows = training_rows(tables, current).select(
        "embedding", position.cast("int").alias("target"),
        F.pmod(F.xxhash64("root_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    moments = _moments(rows)
    fitted = {}
    for fold in range(FOLDS):
        others: dict[int, np.ndarray] = {}
        for (part, target), m in moments.items():
            if part != fold:
                others[target] = others.get(target, 0) + m
        for n in COMPONENT_COUNTS:
            fitted[fold, n] = linear_discriminant(others, n, len(current.classes))

    @F.pandas_udf("array<int>")
    def correct(embedding: pd.Series, target: pd.Series, fold: pd.Series) -> pd.Series:
        if embedding.empty:
            return pd.Series([], dtype=object)
        x = np.stack(embedding.to_numpy()).astype(float)
        hits = np.zeros((len(x), len(COMPONENT_COUNTS)), dtype=np.int32)
        for part in fold.unique():
            own = (fold == part).to_numpy()
            for at, n in enumerate(COMPONENT_COUNTS):
                w = fitted[part, n]
                hits[own, at] = (x[own, :n] @ w[:, 1:].T + w[:, 0]).argmax(axis=1) == target[own]
        return pd.Series(list(hits))

    tested = rows.select(correct("embedding", "target", "fold").alias("hits"))
    totals = tested.agg(F.count("*").alias("n_points"), F.array(*[
        F.struct(F.lit(n).alias("components"),
                 F.coalesce(F.sum(F.col("hits")[at]), F.lit(0)).cast("long").alias("n_correct"))
        for at, n in enumerate(COMPONENT_COUNTS)]).alias("counts"))
    return totals.select("n_points", F.inline("counts")).select(
        "components", "n_points", "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_points")).alias("accuracy"))

"""Linear softmax scoring of embedding arrays.

The fitted model is small (classes x components weights), so it is read to
the driver once and shipped with the plan.  By default each Arrow batch of
embeddings is scored with one NumPy matrix product (``method="arrow"``).
``method="expression"`` writes every class score as a literal sum of
products instead; that keeps the work in the JVM, but the generated method
is too large for the JIT compiler and runs several times slower.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perivox.functions.labels import argmax_label, posterior_column

# A model table larger than this is not a linear classifier of embeddings.
MAX_CLASSES = 1000


@dataclass(frozen=True)
class LinearModel:
    """Multinomial linear classifier: softmax(intercept + weights . x)."""

    classes: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]
    one_vs_rest: bool = False

    @property
    def components(self) -> int:
        return len(self.weights[0])

    @classmethod
    def from_table(cls, model: DataFrame, one_vs_rest: bool = False) -> "LinearModel":
        """Read a ``class_index, class, intercept, weights`` table, in index order."""
        rows = (model.select("class_index", "class", "intercept", "weights")
                .orderBy("class_index").limit(MAX_CLASSES + 1).collect())
        if not rows or len(rows) > MAX_CLASSES:
            raise ValueError(f"model table must hold 1..{MAX_CLASSES} classes")
        widths = {len(r["weights"]) for r in rows}
        if len(widths) != 1:
            raise ValueError("every class needs the same number of weights")
        return cls(tuple(r["class"] for r in rows),
                   tuple(float(r["intercept"]) for r in rows),
                   tuple(tuple(float(w) for w in r["weights"]) for r in rows),
                   one_vs_rest)

    def logits(self, embedding: str = "embedding") -> list[Column]:
        """One linear score per class; components are widened to double first.

        Each score is written as one SQL expression (a literal sum of
        products), parsed once in the JVM and compiled by code generation.
        """
        comps = [f"CAST(get(`{embedding}`, {j}) AS DOUBLE)" for j in range(self.components)]
        out = []
        for b, ws in zip(self.intercepts, self.weights):
            values = [float(b)] + [float(w) for w in ws]
            if not all(math.isfinite(v) for v in values):
                raise ValueError("model weights and intercepts must be finite")
            terms = [f"({values[0]!r}D)"] + [f"{c} * ({w!r}D)"
                                             for c, w in zip(comps, values[1:]) if w != 0.0]
            out.append(F.expr(" + ".join(terms)))
        return out

    def posteriors_from_logits(self, logits: Sequence[Column]) -> list[Column]:
        """Class probabilities from the per-class scores.

        Softmax by default, shifted by the largest score so exp never
        overflows; with ``one_vs_rest`` each class gets a sigmoid and the
        results are normalised to sum to one.
        """
        if self.one_vs_rest:
            parts = [F.lit(1.0) / (F.lit(1.0) + F.exp(-z)) for z in logits]
        else:
            top = F.greatest(*logits) if len(logits) > 1 else logits[0]
            parts = [F.exp(z - top) for z in logits]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return [p / total for p in parts]


def valid_embedding(embedding: str = "embedding", components: int = 64) -> Column:
    """An embedding of exactly ``components`` values, none of them NULL."""
    e = F.col(embedding)
    return (e.isNotNull() & (F.size(e) == components)
            & F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v)))


def _arrow_posteriors(model: LinearModel, embedding: str) -> Column:
    """Array of class posteriors, computed per Arrow batch with NumPy."""
    weights = np.asarray(model.weights, dtype=np.float64)
    intercepts = np.asarray(model.intercepts, dtype=np.float64)
    one_vs_rest = model.one_vs_rest

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def posteriors(batch: pd.Series) -> pd.Series:
        if len(batch) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(batch.to_numpy()).astype(np.float64)
        z = x @ weights.T + intercepts
        if one_vs_rest:
            p = 1.0 / (1.0 + np.exp(-z))
        else:
            p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        return pd.Series(list(p))

    return posteriors(F.col(embedding))


def score(df: DataFrame, model: LinearModel, embedding: str = "embedding",
          keep_embedding: bool = True, method: str = "arrow") -> DataFrame:
    """Add ``{class}_posterior`` columns and ``pred_label`` (argmax) to ``df``.

    Rows must carry a valid embedding (see :func:`valid_embedding`); every
    such row gets a label.  The posteriors are computed once and the label
    is derived from them, so the two never disagree.
    """
    names = [posterior_column(c) for c in model.classes]
    if method == "arrow":
        scored = df.withColumn("__p", _arrow_posteriors(model, embedding))
        scored = scored.withColumns({n: F.col("__p")[i] for i, n in enumerate(names)}).drop("__p")
    elif method == "expression":
        tmp = [f"__logit_{i}" for i in range(len(names))]
        # Scores first, in their own projection, so each sum is computed once
        # per row and not repeated inside every posterior.  Filter on the
        # outputs only after a shuffle: a filter pushed below these
        # projections would repeat the class scores inside the predicate.
        scored = df.withColumns(dict(zip(tmp, model.logits(embedding))))
        probs = model.posteriors_from_logits([F.col(t) for t in tmp])
        scored = scored.withColumns(dict(zip(names, probs))).drop(*tmp)
    else:
        raise ValueError(f"unknown scoring method {method!r}")
    scored = scored.withColumn("pred_label",
                               argmax_label([F.col(n) for n in names], model.classes))
    if not keep_embedding:
        scored = scored.drop(embedding)
    return scored


def score_with_model(df: DataFrame, model: object, classes: Sequence[str],
                     embedding: str = "embedding") -> DataFrame:
    """As :func:`score`, with any fitted model that has ``predict_proba``.

    The model gets the embeddings of an Arrow batch as rows of a matrix and
    returns one column per class, in the order of ``classes``.  It is sent to
    the tasks, so it must be picklable.  Embeddings with NaN or infinite values
    get NULL posteriors and label, as do rows for which the model returns NaN.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def posteriors(batch: pd.Series) -> pd.Series:
        if len(batch) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(batch.to_numpy()).astype(np.float64)
        usable = np.isfinite(x).all(axis=1)
        p = np.full((len(x), len(classes)), np.nan)
        if usable.any():
            p[usable] = model.predict_proba(x[usable])
        return pd.Series([None if np.isnan(row).any() else row for row in p], dtype=object)

    names = [posterior_column(c) for c in classes]
    scored = df.withColumn("__p", posteriors(F.col(embedding)))
    scored = scored.withColumns({n: F.col("__p")[i] for i, n in enumerate(names)}).drop("__p")
    return scored.withColumn("pred_label", argmax_label([F.col(n) for n in names], classes))


def posterior_names(classes: Sequence[str]) -> list[str]:
    return [posterior_column(c) for c in classes]

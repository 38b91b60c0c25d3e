"""Label expressions: argmax with first-class tie break, flags, colours, hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from perivox.config import LABEL_COLORS

POSTERIOR_SUFFIX = "_posterior"


def posterior_column(cls: str) -> str:
    return f"{cls}{POSTERIOR_SUFFIX}"


def count_column(cls: str) -> str:
    return f"n_level2_{cls}"


def argmax_label(values: Sequence[Column], classes: Sequence[str]) -> Column:
    """Class whose value is largest; the first class wins a tie.

    NULL when every value is NULL (a chunk or node without pooled points).
    """
    arr = F.array(*values)
    pos = F.array_position(arr, F.array_max(arr))
    return F.when(pos > 0, F.element_at(F.array(*[F.lit(c) for c in classes]),
                                         pos.cast("int")))


def one_hot(label: Column, cls: str) -> Column:
    """True when ``label`` equals ``cls``; a NULL label gives False."""
    return label.eqNullSafe(F.lit(cls))


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of the columns.

    Deterministic, so reruns, retries and repartitioning give equal values.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def label_color(label: Column) -> Column:
    """Display colour of a label, NULL for an unknown one."""
    pairs = []
    for name, color in LABEL_COLORS.items():
        pairs += [F.lit(name), F.lit(color)]
    return F.try_element_at(F.create_map(*pairs), label)


def normalise_label_text(raw: Column) -> Column:
    """Trim, lower-case and drop white space around '/' of free-text labels."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"\s*/\s*", "/")

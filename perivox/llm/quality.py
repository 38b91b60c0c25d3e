"""Quality rules: a table of thresholds evaluated in one Spark projection.

``counts`` has the words, symbols, stop words, repeated lines and repeated
five-word windows of a whole text; ``passes`` turns a table of ``Rule`` rows
into one boolean expression over them.  Everything is a
built-in function, so the scan, the counts and the verdict run in one stage
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perivox.llm.columns import let

# White space that separates words, as characters and as a pattern.
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
    "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit",
    "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "est", "et", "la", "le", "les", "par", "pas", "pour", "que",
    "qui", "sur", "un", "une",
    "con", "del", "el", "en", "las", "lo", "los", "para", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """A text fails if ``numerator / denominator`` lies outside [low, high]."""

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word length", "word_chars", "n_words", low=1.5, high=25.0),
    Rule("symbols", "n_symbols", "n_words", high=0.25),
    Rule("stop words", "n_stop_words", "n_words", low=0.01),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.50),
)
MIN_WORDS = 10


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text.

    Windows are sorted by hash, so equal ones become neighbours; the covered
    words are then summed over the sorted start positions.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, j: F.coalesce(
                F.least(F.lit(WINDOW), F.get(starts, j + 1) - at), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n)

    def repeats(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: let(
            F.sort_array(F.transform(
                F.filter(s, lambda w, j: F.coalesce(w["h"] == F.get(s, j - 1)["h"], F.lit(False))
                         | F.coalesce(w["h"] == F.get(s, j + 1)["h"], F.lit(False))),
                lambda w: w["i"])),
            covered))

    return F.when(F.size(words) > WINDOW, let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), repeats(h)).otherwise(0))).otherwise(0)


def counts(text: Column) -> Column:
    """Counts of one text as a struct of longs; a null or empty text has 0 everywhere."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_PATTERN))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    fields = lambda w, line: {
        "n_words": F.size(w),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))),
        "n_repeat_words": _repeated_words(w),
        "n_lines": F.size(line),
        "n_dup_lines": F.size(line) - F.size(F.array_distinct(line)),
    }
    return let(words, lambda w: let(lines, lambda line: F.struct(*[
        value.cast("long").alias(name) for name, value in fields(w, line).items()])))


def base_failed(found: Column) -> Column:
    """Whether a text has under ten words, or over a fifth of them in repeated windows."""
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > 20 * found["n_words"])


def passes(found: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The base rules and every row of ``rules`` as one expression; a ratio over 0 is 0."""
    verdict = ~base_failed(found)
    for rule in rules:
        ratio = F.when(found[rule.denominator] > 0,
                       found[rule.numerator] / found[rule.denominator]).otherwise(0.0)
        verdict = verdict & ratio.between(rule.low, rule.high)
    return verdict


def judge(documents: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """The counts of every whole text with ``base_failed`` and ``kept``.

    Returns one row per input row: the id column, the counts and the verdict.
    Null and empty texts fail.  Other columns of the input are not read.
    """
    found = documents.select(F.col(id_column).alias("id"), counts(F.col(text_column)).alias("found"))
    return found.select(F.col("id").alias(id_column), "found.*",
                        base_failed(F.col("found")).alias("base_failed"),
                        passes(F.col("found"), rules).alias("kept"))


def keep_good(documents: DataFrame, rules: Sequence[Rule] = RULES,
              text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text passes."""
    return documents.where(let(counts(F.col(text_column)), lambda found: passes(found, rules)))

"""Token files compressed by a Re-Pair grammar, with random access.

Documents are written in ascending id order.  A shard holds about a million
tokens of neighbouring documents: pairs of symbols that are frequent in it are
replaced by new symbols again and again, and what is left is stored with the
rules and with the number of tokens that each new symbol stands for.  A reader
can thus find and expand any range of tokens without the rest of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perivox.llm.batches import binary_column, bounded, gather
from perivox.llm.tokens import encode_with_end, encoder, read_vocabulary

SHARD_TOKENS = 1 << 20
# A pair becomes a rule if it makes up at least this share of a shard, and at
# least so many pairs of it.
MIN_SHARE, MIN_COUNT = 1 / 5000, 4
# Pairs are first counted in this many slots; those in busy slots exactly.
SLOTS = 1 << 18


class Grammar(NamedTuple):
    """Symbols under ``first_rule`` are token ids; ``first_rule + k`` is rule k."""

    sequence: np.ndarray
    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray


def _frequent_pairs(sequence: np.ndarray, closed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent pairs, most frequent first; where they occur, and as which of them."""
    least = max(MIN_COUNT, int(len(sequence) * MIN_SHARE))
    left, right = sequence[:-1], sequence[1:]
    slots = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA6B)) >> np.uint32(14)
    busy = np.bincount(slots, minlength=SLOTS) >= least
    at = np.flatnonzero(busy[slots] & ~closed[:-1])
    pairs, which, counts = np.unique(left[at].astype(np.uint64) << np.uint64(32) | right[at],
                                     return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts >= least)]
    rank = np.full(len(pairs), len(order))
    rank[order] = np.arange(len(order))
    found = rank[which] < len(order)
    return pairs[order], at[found], rank[which][found]


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """The grammar of documents that end at ``ends``, and where they end in its sequence.

    No pair spans two documents.  Of overlapping pairs the more frequent one
    is replaced, and of equal ones the first.
    """
    sequence = ids.astype(np.uint32)
    closed = np.zeros(len(sequence), bool)
    closed[ends[np.diff(ends, prepend=0) > 0] - 1] = True
    first_rule = int(sequence.max(initial=0)) + 1
    rules, lengths = np.zeros((0, 2), np.uint32), np.ones(first_rule, np.int64)
    while len(sequence) > 1:
        pairs, at, rank = _frequent_pairs(sequence, closed)
        if not len(pairs):
            break
        order = np.full(len(sequence) + 1, len(pairs))
        order[at + 1] = rank
        after = np.append(order[2:], len(pairs))
        best = (rank <= order[at]) & (rank <= after[at])
        at, rank = at[best], rank[best]
        # What still overlaps are runs of one pair, of which every other goes.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
        at, rank = at[place % 2 == 0], rank[place % 2 == 0]
        new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        sequence[at] = len(lengths) + rank
        closed[at] = closed[at + 1]
        rules, lengths = np.concatenate([rules, new]), np.append(lengths, lengths[new].sum(1))
        sequence, closed = np.delete(sequence, at + 1), np.delete(closed, at + 1)
    full = np.diff(ends, prepend=0) > 0
    new_ends = np.zeros(len(ends), np.int64)
    new_ends[full] = np.flatnonzero(closed) + 1
    return (Grammar(sequence, first_rule, rules, lengths[first_rule:]),
            np.maximum.accumulate(new_ends))


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    parts = list(np.arange(grammar.first_rule, dtype=np.uint32).reshape(-1, 1))
    for left, right in grammar.rules.tolist():
        parts.append(np.concatenate([parts[left], parts[right]]))
    lengths = _lengths(grammar)
    return gather(np.concatenate(parts), (np.cumsum(lengths) - lengths)[symbols], lengths[symbols])


def _lengths(grammar: Grammar) -> np.ndarray:
    return np.concatenate([np.ones(grammar.first_rule, np.int64), grammar.rule_lengths])


def token_range(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a shard, expanding only the symbols that hold them."""
    ends = np.cumsum(_lengths(grammar)[grammar.sequence])
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    if start >= stop or first >= len(ends):
        return np.zeros(0, np.uint32)
    before = int(ends[first - 1]) if first else 0
    return expand(grammar, grammar.sequence[first:last + 1])[start - before:stop - before]


def write_token_files(documents: DataFrame, folder: str, vocabulary: str,
                      id_column: str = "doc_id", text_column: str = "text", end: int = 0,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write the ids in ascending order of the id column.

    Each document ends with the id ``end``, so a null or empty text is that id
    alone.  Parts are ranges of ids; ``tokens_before`` counts a part's tokens
    before a shard.  Null ids come first; repeated ids keep all their rows.
    """
    content = read_vocabulary(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(content)
        part, before, size = TaskContext.get().partitionId(), 0, 0
        ids, keys, ends = [], [], []

        def shard() -> pa.RecordBatch:
            nonlocal before, size, ids, keys, ends
            grammar, symbol_ends = compress(np.concatenate(ids), np.array(ends))
            row = (part, before, size, keys, symbol_ends.astype(np.uint32).tobytes(),
                   grammar.first_rule, grammar.sequence.tobytes(), grammar.rules.tobytes(),
                   grammar.rule_lengths.astype(np.uint32).tobytes())
            before, size, ids, keys, ends = before + size, 0, [], [], []
            return pa.record_batch([[value] for value in row], schema=schema)

        for batch in bounded(batches):
            schema = pa.schema([
                ("part", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
                ("documents", pa.list_(batch.schema.types[0])), ("ends", pa.binary()),
                ("first_rule", pa.int32()), ("sequence", pa.binary()), ("rules", pa.binary()),
                ("rule_lengths", pa.binary())])
            for key, text in zip(*[column.to_pylist() for column in batch.columns]):
                ids.append(encode_with_end(encoding, text, end))
                keys.append(key)
                size += len(ids[-1])
                ends.append(size)
                if size >= shard_tokens:
                    yield shard()
        if keys:
            yield shard()

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(work, f"part int, tokens_before long, n_tokens long, documents array<{kind}>, "
                       "ends binary, first_rule int, sequence binary, rules binary, "
                       "rule_lengths binary")
     .write.option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``id``, ``start`` (ids of all documents before it) and ``ids``."""
    shards = spark.read.parquet(folder)
    # One row for each task that wrote, so small enough to send everywhere.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", (
        F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    kind = shards.schema["documents"].dataType.elementType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names
                       if name != "documents"}
                numbers = lambda name: np.frombuffer(row[name], np.uint32)
                grammar = Grammar(numbers("sequence"), row["first_rule"],
                                  numbers("rules").reshape(-1, 2), numbers("rule_lengths"))
                symbol_ends = np.cumsum(_lengths(grammar)[grammar.sequence])
                ends = symbol_ends[numbers("ends").astype(np.int64) - 1]
                ids = expand(grammar, grammar.sequence)
                yield pa.record_batch({
                    "id": batch.column("documents")[i].values,
                    "start": row["start"] + np.concatenate([[0], ends[:-1]]),
                    "ids": binary_column(ids, ends)})

    return (shards.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("part_start") + F.col("tokens_before"))
            .drop("part", "part_start", "tokens_before", "n_tokens")
            .mapInArrow(work, f"id {kind}, start long, ids binary"))

"""Byte-level BPE as relational queries inside every Spark partition.

A text is split into words by the vocabulary's pattern.  The distinct words of
a batch become rows of (word, position, token) in an in-process DuckDB table;
a recursive query joins neighbouring tokens with the merge table and contracts
each word's pair of lowest rank until no pair is left.  Decoding joins token
rows with the vocabulary and aggregates their bytes in order.

Contracting every occurrence of a word's lowest pair in one step gives the
same tokens as taking the leftmost again and again, because a merge never
makes a pair of a lower rank than its own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.llm.batches import binary_column, bounded, gather, texts

# Contractions, words, numbers and other signs with the space before them,
# and white space: how the byte-level vocabularies split a text.  Possessive
# repeats give the same words as plain ones, faster.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# Words whose tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

# A longer word is encoded in pieces of this many bytes, which are then joined.
LONG_WORD, PIECE = 1000, 50
# Bytes that one recursive query contracts; it holds the rows of all its steps.
QUERY_BYTES = 200_000

# One step per level of recursion: rows of words with a pair left are joined
# with the merge table.  ``place`` counts from the last row that starts no
# lowest pair: in a run such as "aaaa" odd places take the row after them in,
# and even places are gone.
CONTRACT = """
WITH RECURSIVE step(word, pos, token, unfinished) AS (
    SELECT word, pos, token, true FROM symbols
  UNION ALL
    SELECT * FROM (
      WITH paired AS (
        SELECT word, pos, token, lead(token) OVER w AS following, row_number() OVER w AS i
        FROM step WHERE unfinished WINDOW w AS (PARTITION BY word ORDER BY pos)),
      ranked AS (
        SELECT p.*, m.merged
        FROM paired p LEFT JOIN merges m ON m.lhs = p.token AND m.rhs = p.following),
      best AS (
        SELECT word, min(merged) AS lowest FROM ranked GROUP BY word),
      runs AS (
        SELECT *, coalesce(merged = lowest, false) AS found,
               i - coalesce(max(CASE WHEN merged = lowest THEN 0 ELSE i END)
                 OVER (PARTITION BY word ORDER BY pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS place
        FROM ranked JOIN best USING (word))
      SELECT word, pos, CASE WHEN found THEN merged ELSE token END, lowest IS NOT NULL
      FROM runs WHERE place % 2 = 1))
SELECT word, token FROM step WHERE NOT unfinished ORDER BY word, pos
"""

DECODE = """
SELECT t.text, unhex(string_agg(v.bytes, '' ORDER BY t.pos)) AS decoded
FROM tokens t JOIN vocabulary v ON v.token = t.token GROUP BY t.text ORDER BY t.text
"""


class Vocabulary:
    """The rank table in DuckDB, and the words encoded so far."""

    def __init__(self, rank_lines: bytes, pattern: str) -> None:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines())}
        merges = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.split = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tables = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self._load("merges", pa.table(dict(zip(
            ("lhs", "rhs", "merged"), np.array(merges, np.int32).reshape(-1, 3).T))))
        self._load("vocabulary", pa.table({
            "token": pa.array(ranks.values(), pa.int32()),
            "bytes": [token.hex() for token in ranks]}))
        self.forget()

    def _load(self, name: str, rows: pa.Table) -> None:
        self.tables.register("incoming", rows)
        self.tables.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.tables.unregister("incoming")

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int64)

    def contract_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in one array, and how many each word has, by the recursive query."""
        flat, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        sizes = np.array([len(word) for word in words], np.int64)
        query = (np.cumsum(sizes) - sizes) // QUERY_BYTES
        for start, end in zip(starts := np.flatnonzero(np.diff(query, prepend=-1)), [*starts[1:], len(words)]):
            word = np.repeat(np.arange(end - start, dtype=np.int32), sizes[start:end])
            self._load("symbols", pa.table({
                "word": word, "pos": np.arange(len(word), dtype=np.int32),
                "token": self.byte_ranks[np.frombuffer(b"".join(words[start:end]), np.uint8)]}))
            rows = self.tables.sql(CONTRACT).to_arrow_table()
            flat.append(rows["token"].to_numpy())
            lengths.append(np.bincount(rows["word"].to_numpy(), minlength=end - start))
        return np.concatenate(flat), np.concatenate(lengths)

    def contract(self, words: list[bytes]) -> list[np.ndarray]:
        """The tokens of every word."""
        flat, lengths = self.contract_all(words)
        return np.split(flat, np.cumsum(lengths)[:-1]) if words else []

    def contract_long(self, word: bytes) -> np.ndarray:
        """The tokens of one long word: its pieces are encoded apart and joined two by two."""
        parts = self.contract([word[i:i + PIECE] for i in range(0, len(word), PIECE)])
        while len(parts) > 1:
            rest = parts[len(parts) // 2 * 2:]
            parts = self._join(parts[:len(parts) // 2 * 2:2], parts[1::2]) + rest
        return parts[0]

    def _join(self, lefts: list[np.ndarray], rights: list[np.ndarray]) -> list[np.ndarray]:
        """The tokens of each left word followed by its right one.

        Tokens are a word's encoding exactly if every two neighbours, encoded
        together, stay as they are.  So only a stretch around the joint is
        encoded again, and widened until this holds at both its ends.
        """
        joined: list = [None] * len(lefts)
        unfinished, width = list(range(len(lefts))), 1
        text = lambda tokens: b"".join(map(self.bytes_of.__getitem__, tokens.tolist()))
        while unfinished:
            middles = self.contract([text(np.concatenate([lefts[i][-width:], rights[i][:width]]))
                                     for i in unfinished])
            seams = [(i, pair) for i, middle in zip(unfinished, middles) for pair in (
                np.append(lefts[i][-width - 1:-width], middle[0]), np.append(middle[-1], rights[i][width:width + 1]))
                if len(pair) == 2]
            broken = {i for (i, pair), again in zip(seams, self.contract([text(pair) for _, pair in seams]))
                      if not np.array_equal(pair, again)}
            for i, middle in zip(unfinished, middles):
                if i not in broken:
                    joined[i] = np.concatenate([lefts[i][:-width], middle, rights[i][width:]])
            unfinished, width = sorted(broken), 4 * width
        return joined

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember their tokens."""
        # Long words come last, so that all others stay in one array.
        words = sorted(words, key=lambda word: len(word.encode()) > LONG_WORD)
        encoded = [word.encode() for word in words]
        tokens, lengths = self.contract_all([word for word in encoded if len(word) <= LONG_WORD])
        long = [self.contract_long(word) for word in encoded[len(lengths):]]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.flat = np.concatenate([self.flat, tokens, *long])
        self.lengths = np.concatenate([self.lengths, lengths, np.array([len(found) for found in long], np.int64)])

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text ends in it."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        split = [self.split(text) for text in batch]
        if new := sorted(set().union(*split) - self.known.keys()):
            self.learn(new)
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        lengths = self.lengths[words]
        ids = gather(self.flat, (np.cumsum(self.lengths) - self.lengths)[words], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([len(text) for text in split])]
        return ids.astype(np.uint32), ends

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of every id sequence."""
        text = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
        self._load("tokens", pa.table({"text": text, "pos": np.arange(len(ids), dtype=np.int32),
                                       "token": ids.astype(np.int32)}))
        rows, decoded = self.tables.sql(DECODE).to_arrow_table(), [b""] * len(ends)
        for i, value in zip(rows["text"].to_pylist(), rows["decoded"].to_pylist()):
            decoded[i] = value
        return decoded


@lru_cache(maxsize=1)
def _vocabulary(rank_lines: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(rank_lines, pattern)


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = [value or b"" for value in column.to_pylist()]
    return (np.frombuffer(b"".join(values), np.uint32),
            np.cumsum([len(value) // 4 for value in values], dtype=np.int64))


def encode(documents: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """Token ids of every whole text: the id column and ``ids``.

    ``ranks`` is the path of a rank file that the caller can read; its content
    travels with the tasks.  ``ids`` holds little-endian unsigned 32-bit
    integers.  Null and empty texts have none.  Rows are encoded where they
    lie, without a shuffle.
    """
    return _apply(documents, ranks, id_column, text_column, pattern, decoding=False)


def round_trip(documents: DataFrame, ranks: str, id_column: str = "doc_id",
               text_column: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``encode`` with a third column, ``decoded``: the bytes that the ids stand for."""
    return _apply(documents, ranks, id_column, text_column, pattern, decoding=True)


def decode(encoded: DataFrame, ranks: str, id_column: str = "doc_id",
           ids_column: str = "ids") -> DataFrame:
    """The bytes of every id sequence: the id column and ``decoded``.

    A null sequence counts as an empty one; an id outside the vocabulary adds
    no bytes.
    """
    rank_lines = Path(ranks).read_bytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(rank_lines, PATTERN)
        for batch in bounded(batches):
            decoded = vocabulary.decode(*_ids(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(decoded, pa.binary())],
                                  ["id", "decoded"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, decoded binary").withColumnRenamed("id", id_column)


def _apply(documents: DataFrame, ranks: str, id_column: str, text_column: str, pattern: str,
           decoding: bool) -> DataFrame:
    rank_lines = Path(ranks).read_bytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(rank_lines, pattern)
        for batch in bounded(batches):
            ids, ends = vocabulary.encode(texts(batch.column(1)))
            columns = {"id": batch.column(0), "ids": binary_column(ids, ends)}
            if decoding:
                columns["decoded"] = pa.array(vocabulary.decode(ids, ends), pa.binary())
            yield pa.record_batch(columns)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, ids binary" + ", decoded binary" * decoding
    return rows.mapInArrow(work, schema).withColumnRenamed("id", id_column)

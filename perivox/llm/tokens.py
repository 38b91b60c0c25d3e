"""Token ids of a ``tokenizers`` vocabulary file, encoded inside Spark tasks."""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

from perivox.llm.bpe import PATTERN


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies.

    Printable bytes stand for themselves; the rest follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file's content.

    tiktoken gives the same ids as the tokenizers library without special
    tokens, in about a third of the time.
    """
    alphabet = _byte_alphabet()
    content = json.loads(vocabulary)
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def read_vocabulary(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def encode_with_end(encoding: tiktoken.Encoding, text: str | None, end: int) -> np.ndarray:
    """Ids of one text followed by the id ``end``; null counts as an empty text."""
    return np.append(encoding.encode_to_numpy(text or ""), np.uint32(end))

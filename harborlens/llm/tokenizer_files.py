"""Tokenizer files: read where a job starts, and shipped to the tasks as bytes."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split of byte-level BPE vocabularies: contractions, then runs of letters,
# digits or other signs with at most one leading blank, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, with that byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """Token ids of a byte-level BPE file in the ``tokenizers`` format.

    The ids are those of the ``tokenizers`` library without added special tokens.
    Most texts are encoded by tiktoken from the same vocabulary, which is several
    times faster; texts that its split pattern can't handle (very long runs of
    white space) go through the ``tokenizers`` library itself.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        split = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("expected a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = byte_characters()
        ranks = {bytes(map(to_byte.__getitem__, piece)): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.size = max([*ranks.values(), *special.values()]) + 1
        self._fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._content = content
        self.ranks = ranks

    @cached_property
    def _exact(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._content)

    def ids(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_level_tokenizer(content: bytes) -> ByteLevelTokenizer:
    """One tokenizer for each file and Python worker."""
    return ByteLevelTokenizer(content)

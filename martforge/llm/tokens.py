"""Token ids of a byte-level BPE vocabulary file, as fast as its merges allow."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

#: How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if printable, else the next free one from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class ByteLevelEncoder:
    """Gives the ids that the ``tokenizers`` library gives for the same vocabulary file.

    ``vocabulary`` maps token bytes to ids in merge order, ``special`` whole strings to ids. The
    object is small and is sent to executors, which then need no vocabulary file.
    """

    vocabulary: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> ByteLevelEncoder:
        data, letters = json.loads(Path(path).read_text("utf-8")), _letters()
        special = {x["content"]: x["id"] for x in data["added_tokens"]}
        vocabulary = {bytes(map(letters.get, t)): i for t, i in data["model"]["vocab"].items() if t not in special}
        return cls(vocabulary, special)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.vocabulary, special_tokens=self.special)

    @property
    def largest_id(self) -> int:
        return max(*self.vocabulary.values(), *self.special.values(), 0)

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "special": self.special}

    def encode(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self.special):
            return np.array(self._encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(self._encoding.encode_ordinary(text), "<u4")

"""Token ids of a byte-level BPE vocabulary, encoded inside Spark tasks."""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The special token that ends a text, and its id.
END_OF_TEXT = ("<|endoftext|>", 50256)


@lru_cache(maxsize=4)
def _encoding(rank_lines: bytes, *special: tuple[str, int]) -> tiktoken.Encoding:
    """Python workers are reused, so a vocabulary is built once per worker and not once per task."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))


class Vocabulary:
    """A rank file, read once where the job starts and shipped with the task code (under 1 MB).

    Names of the given special tokens inside a text become their ids; those of others are ordinary text.
    """

    def __init__(self, rank_lines: bytes, *special: tuple[str, int]):
        self.rank_lines, self.special = rank_lines, special

    @classmethod
    def read(cls, folder: str | None = None, name: str = RANK_FILE, special: tuple[tuple[str, int], ...] = ()) -> Vocabulary:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return cls(file.read(), *special)

    def encode(self, text: str | None) -> array:
        """Ids of the whole text as unsigned 32-bit integers; null is the empty text."""
        if not text:
            return array("I")
        encoding = _encoding(self.rank_lines, *self.special)
        if any(name in text for name, _ in self.special):
            return array("I", encoding.encode(text, allowed_special="all"))
        return array("I", encoding.encode_ordinary(text))

    def count(self, text: str | None) -> int:
        return len(self.encode(text))

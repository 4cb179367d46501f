"""Byte-pair token ids of many texts, encoding each repeated word once.

The vocabulary is a published one, given as a rank file (a base64 token and
its id per line).  Its split pattern never joins the two sides of a single
space that stands between two visible characters, so texts are cut there and
the ids of each piece are remembered by the worker.
"""

from __future__ import annotations

import base64
import re
from array import array

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: A worker forgets what it knows when it has seen this many distinct words (about 100 MB).
REMEMBERED_WORDS = 400_000


class WordEncoder(dict):
    """Maps a word to the bytes of its ids (unsigned 32-bit, little-endian), with the space before it."""

    def __init__(self, ranks: str):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={END_OF_TEXT: len(vocabulary)}
        )

    def ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.ids(" " + word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, equal to encoding it in one go."""
        first, *words = BETWEEN_WORDS.split(text)
        return self.ids(first) + b"".join(map(self.__getitem__, words))


_encoders: dict[int, WordEncoder] = {}


def shared_encoder(ranks: str) -> WordEncoder:
    """One encoder per worker process and vocabulary, kept between tasks."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(ranks)
    return _encoders[key]

"""Token counts under a unigram vocabulary, without encoding every word anew.

The best segmentation of a word is found by a forward pass over its
characters: the best score up to each position, and how many tokens reach it.
Words that begin alike share that work.  The new distinct words of a batch are
inserted in order, which walks their trie depth first, so each shared prefix is
scored once; the count at the end of a word is kept for all its repetitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import text_slices

WORD_START = "▁"
#: A worker forgets its counts when it has seen this many distinct words (about 100 MB).
REMEMBERED_WORDS = 1_000_000


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces of a published vocabulary with log-probabilities that fall with their rank.

    The file ranks its pieces but holds no frequencies, so the usual law of
    word frequencies stands in: probability in proportion to 1 / rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return {model.id_to_piece(k): -math.log(rank) - total for rank, k in enumerate(ids, 1)}


class TrieCounter(dict):
    """Maps a word to its number of tokens; ``insert`` scores new words along their trie."""

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        self.vocabulary = vocabulary
        self.unknown = min(vocabulary.values(), default=0.0) - 10.0
        by_last: dict[str, set[int]] = {}
        for piece in vocabulary:
            by_last.setdefault(piece[-1], set()).add(len(piece))
        self.piece_lengths = {c: sorted(n) for c, n in by_last.items()}

    def insert(self, words: Iterable[str]) -> None:
        scores, tokens, before = [0.0], [0], ""  # the path from the root to the word inserted last
        for word in sorted(words):
            text = WORD_START + word
            shared = len(commonprefix((before, text)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                best, n = scores[-1] + self.unknown, tokens[-1] + len(text[end - 1].encode())
                for length in self.piece_lengths.get(text[end - 1], ()):
                    if length > end:
                        break
                    value = self.vocabulary.get(text[end - length : end])
                    if value is not None and scores[end - length] + value > best:
                        best, n = scores[end - length] + value, tokens[end - length] + 1
                scores.append(best)
                tokens.append(n)
            self[word] = tokens[-1]
            before = text

    def count(self, texts: list[list[str]]) -> list[int]:
        new = set().union(*texts) - self.keys()
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = set().union(*texts)
        self.insert(new)
        return [sum(map(self.__getitem__, words)) for words in texts]


_counters: dict[int, TrieCounter] = {}


def _count(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value and id(shared.value) not in _counters:  # one per worker and vocabulary, kept between tasks
            _counters.clear()
            _counters[id(shared.value)] = TrieCounter(shared.value)
        counter = _counters.get(id(shared.value)) or TrieCounter(shared.value)
        for batch in text_slices(batches, "text", 8 << 20):
            texts = [(x or "").split() for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(list(map(len, texts)), type=pa.int64()), pa.array(counter.count(texts), type=pa.int64())],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return count


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """Tokens of each text when every word takes its most probable segmentation.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  ``vocabulary`` maps pieces to log-probabilities; a word's first
    piece starts with U+2581.  A character that no piece covers costs as many
    tokens as it has UTF-8 bytes.  Returns one row per row of ``docs``:
    ``doc_id, n_words`` (runs without white space) and ``n_tokens``.  A null
    text has none of either.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_count(shared), "doc_id long, n_words long, n_tokens long")

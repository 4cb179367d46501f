"""Which tokens of two vocabularies stand for the same piece of text.

Both tokenizers cover a text's bytes without gaps, so wherever a token of each
ends at the same byte, the text falls into two halves that can be aligned apart.
Such a shared cut is looked for near the middle, by bisection, and both halves
are treated alike until none is left.  What remains are groups: the smallest
stretches that both vocabularies cover with whole tokens.

A single space between two visible characters is a shared cut in itself as long
as no token reaches over it.  Texts are therefore cut there first, and each
worker aligns a repeated word once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tokens import WordEncoder
from ledgerline.llm.words import text_slices
from ledgerline.session import materialize

SPACE = "▁"
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: A worker forgets what it knows when it has seen more distinct words (about 100 MB); longer words are not kept.
REMEMBERED_WORDS = 150_000
LONGEST_REMEMBERED = 64
#: Up to this many id pairs are sent to every worker (about 50 MB); more are joined by shuffling.
MOST_SENT_PAIRS = 1_000_000
ID_BITS = 24


def flat(token_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All lists in one, and where each begins (with the end of the last)."""
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, token_lists), dtype=np.int64, count=len(token_lists)))))
    return np.fromiter(chain.from_iterable(token_lists), dtype=np.int64, count=starts[-1]), starts


def shared_cuts(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which tokens of ``a`` end where one of ``b`` ends; both are given by the byte after each token.

    ``known`` are places in ``a`` whose ends are shared, the last one among them.
    The stretch before each of these is searched outwards from its middle for a
    shared end and divided there, until no stretch has one.  All stretches of
    one size are searched at the same time.
    """
    shared = np.zeros(len(a), dtype=bool)
    shared[known] = True
    low, high = np.concatenate(([0], known[:-1] + 1)), known  # inner ends of a stretch: low to high - 1
    while len(low):
        found = np.full(len(low), -1)
        searched, step = np.flatnonzero(low < high), 0
        while len(searched):
            away = (step + 1) // 2
            at = (low[searched] + high[searched]) // 2 + (away if step % 2 else -away)
            inner = np.flatnonzero((at >= low[searched]) & (at < high[searched]))
            ends = a[at[inner]]
            hit = inner[b[np.searchsorted(b, ends)] == ends]
            found[searched[hit]] = at[hit]
            step += 1
            searched = searched[(found[searched] < 0) & (step <= high[searched] - low[searched])]
        split = found >= 0
        cut = found[split]
        shared[cut] = True
        low, high = np.concatenate((low[split], cut + 1)), np.concatenate((cut, high[split]))
    return shared


class AlignedWords(dict):
    """Maps a word to its alignment with the space before it; None if a tokenizer doesn't keep its bytes.

    An alignment is the groups as text, the linked id pairs as 64-bit numbers,
    and the numbers of tokens.
    """

    def __init__(self, ranks: str, pieces: bytes):
        super().__init__()
        self.a = WordEncoder(ranks).encoding
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
        self.cut_at_spaces = not any(SPACE in x.lstrip(SPACE) for x in names)
        self.a_length = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.max_token_value)])
        self.b_length = np.array(list(map(len, self.b_bytes)))
        # an id and what follows it: another of its group, or the group's end on its side
        self.named = [f"{i}{mark}" for n, marks in ((len(self.a_length), ",|"), (len(names), ",;")) for mark in marks for i in range(n)]

    def learn(self, words: list[str]) -> None:
        """Align words not seen before, all at once."""
        b_lists = self.b.encode(words, num_threads=1)
        kept = [b"".join([self.b_bytes[i] for i in ids]) == b" " + w.encode() for w, ids in zip(words, b_lists)]
        self.update((w, None) for w, k in zip(words, kept) if not k)
        words, b_lists = [w for w, k in zip(words, kept) if k], [ids for ids, k in zip(b_lists, kept) if k]
        if not words:
            return
        a, a_starts = flat([self.a.encode_ordinary(" " + w) for w in words])
        b, b_starts = flat(b_lists)
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        cuts = np.flatnonzero(shared_cuts(a_ends, b_ends, a_starts[1:] - 1))
        b_cuts = np.searchsorted(b_ends, a_ends[cuts])
        # ids as text: those of the first vocabulary, then of the second, group by group
        n_a, n_b = len(self.a_length), len(self.b_length)
        a_names, b_names = a.copy(), b + 2 * n_a
        a_names[cuts] += n_a
        b_names[b_cuts] += n_b
        a_group, b_group = np.searchsorted(cuts, np.arange(len(a))), np.searchsorted(b_cuts, np.arange(len(b)))
        text = np.empty(len(a) + len(b), dtype=np.int64)
        text[np.arange(len(a)) + np.concatenate(([0], b_cuts + 1))[a_group]] = a_names
        text[np.arange(len(b)) + cuts[b_group] + 1] = b_names
        names = [self.named[k] for k in text.tolist()]
        # between two neighbouring ends of either side lies one token of each
        ends = np.union1d(a_ends, b_ends)
        links = (a[np.searchsorted(a_ends, ends)] << ID_BITS | b[np.searchsorted(b_ends, ends)]).tobytes()
        link_starts = np.concatenate(([0], np.searchsorted(ends, a_ends[a_starts[1:] - 1]) + 1)) * 8
        starts = (a_starts + b_starts).tolist()
        counts = zip(np.diff(a_starts).tolist(), np.diff(b_starts).tolist())
        at = link_starts.tolist()
        for k, (word, (in_a, in_b)) in enumerate(zip(words, counts)):
            self[word] = "".join(names[starts[k] : starts[k + 1]]), links[at[k] : at[k + 1]], in_a, in_b

    def texts(self, texts: list[str | None]) -> Iterator[list[tuple[str, bytes, int, int]]]:
        """The alignments of each text's words in order; none if it is empty or its bytes aren't kept."""
        split = [(BETWEEN_WORDS.split(text) if self.cut_at_spaces else [text]) if text else [] for text in texts]
        self.learn(list(dict.fromkeys(w for words in split for w in words if w not in self)))
        for words in split:
            found = [self[w] for w in words]
            yield [] if None in found else found
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        for word in {w for words in split for w in words if len(w) > LONGEST_REMEMBERED}:
            self.pop(word, None)


_aligned: dict[str, AlignedWords] = {}


def _shared_words(vocabularies, name: str) -> AlignedWords:
    """One memory per worker process and pair of vocabularies, kept between tasks."""
    if name not in _aligned:
        _aligned.clear()
        _aligned[name] = AlignedWords(*vocabularies.value)
    return _aligned[name]


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _align(vocabularies, name: str, with_groups: bool):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _shared_words(vocabularies, name)
        for batch in text_slices(batches, "text"):
            rows, pairs, times = [], [], []
            for parts in words.texts(batch["text"].to_pylist()):
                groups = "".join([p[0] for p in parts])[:-1]
                links = np.frombuffer(b"".join([p[1] for p in parts]), dtype=np.int64)
                distinct, n = np.unique(links, return_counts=True)
                pairs.append(distinct)
                times.append(n)
                digest = hashlib.sha256(groups.encode()).hexdigest() if parts else ""
                rows.append((sum([p[2] for p in parts]), sum([p[3] for p in parts]), groups.count("|"), len(links), digest, groups))
            *counts, digests, groups = zip(*rows)
            offsets = pa.array([0, *accumulate(map(len, pairs))], type=pa.int32())
            columns = [batch["row"], batch["doc_id"], *(pa.array(c, type=pa.int64()) for c in counts), pa.array(digests)]
            columns += [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pairs)))]
            columns += [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times).astype(np.int32)))]
            names = [x.split()[0] for x in ALIGNED.split(", ")]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(groups)] * with_groups, names=names + ["groups"] * with_groups)

    return align


def align_tokens(docs: DataFrame, ranks_file: str, pieces_file: str, with_groups: bool = False) -> DataFrame:
    """How two vocabularies cut each text, and how usual their id pairs are in all texts.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  The first vocabulary is a byte-level one, given as a rank file, the second a ``sentencepiece`` model with byte fallback that puts a
    space before a text; the first gets that space too.  Both files are read
    where this is called.  Special tokens are neither added nor recognised.

    Two tokens are linked where they share a byte.  Returns a row per row of
    ``docs``: ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links
    whose id pair is linked at least as often, over all texts, as any other pair
    with that second id), ``count_sum`` (how often their pairs are linked, summed over its links),
    ``groups_sha256`` and, with ``with_groups``, ``groups``: ids in the form
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or changed by a tokenizer has no tokens and empty
    texts for its groups and their digest.  Repeated rows and null ids count like any other.
    """
    spark = docs.sparkSession
    with open(ranks_file) as a, open(pieces_file, "rb") as b:
        files = a.read(), b.read()
    name = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
    vocabularies = spark.sparkContext.broadcast(files)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = ALIGNED + ", groups string" * with_groups
    aligned = materialize(texts.mapInArrow(_align(vocabularies, name, with_groups), schema), "aligned-tokens")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "n"))
    counts = links.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = materialize(counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("is_best")), "token-pairs")
    usual = F.broadcast(pairs) if pairs.count() <= MOST_SENT_PAIRS else pairs
    sums = links.join(usual, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256", *["groups"] * with_groups,
    )

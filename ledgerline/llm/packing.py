"""Packing documents into fixed-length token sequences with little waste.

How documents combine depends only on how many pieces there are of each
length, at most ``capacity`` numbers whatever the size of the corpus.  Over
this histogram a configuration is a set of lengths that fits one sequence.
A knapsack finds configurations that fill a sequence exactly, one after the
other, from the lengths that lag most in coverage.  Each is used a whole number
of times, and what that leaves is packed by best fit on a scaled-down
histogram, so the work doesn't grow with the corpus.

Pieces then find their place by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokens import shared_encoder
from ledgerline.llm.words import text_slices
from ledgerline.session import materialize

CAPACITY = 2048
END_ID = 0
#: A knapsack chooses from the lengths that lag most in coverage, from more of them when these no longer fill a sequence.
PRICED_LENGTHS = 128
MOST_PRICED_LENGTHS = 512
#: The share of pieces at which the search for full sequences hands over to best fit.
LEFT_TO_BEST_FIT = 0.3
#: Pieces in one best-fit run, however many there are in the corpus.
BEST_FIT_PIECES = 30_000
ROWS_PER_RANKING = 1_000_000

PIECE = "at long, doc_id long, piece int, start long, length long, ids_crc32 long"


def best_configuration(values: np.ndarray, lengths: np.ndarray, most: np.ndarray, capacity: int) -> dict[int, int]:
    """The choice of greatest value that fits: ``{position: times}``, each length at most ``most`` times.

    A knapsack by dynamic programming.  A length that may be used often enters
    as bundles of 1, 2, 4, ... pieces.
    """
    best = np.zeros(capacity + 1)
    bundles, better = [], []
    for k, (value, length, left) in enumerate(zip(values.tolist(), lengths.tolist(), np.minimum(most, capacity // lengths).tolist())):
        n = 1
        while left > 0:
            n = min(n, left)
            with_it = best[: capacity + 1 - n * length] + n * value
            gains = with_it > best[n * length :]
            np.copyto(best[n * length :], with_it, where=gains)
            bundles.append((k, n, n * length))
            better.append(gains)
            left, n = left - n, 2 * n
    taken: dict[int, int] = {}
    room = capacity
    for (k, n, size), gains in zip(reversed(bundles), reversed(better)):
        if room >= size and gains[room - size]:
            taken[k] = taken.get(k, 0) + n
            room -= size
    return taken


def best_fit(left: dict[int, int], capacity: int) -> list[Counter]:
    """One multiset of lengths per sequence: the longest piece first, into the fullest sequence with room."""
    rooms: list[int] = []
    contents: dict[int, list[Counter]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms.pop(k)
                held = contents[room].pop()
            else:
                room, held = capacity, Counter()
            held[length] += 1
            insort(rooms, room - length)
            contents[room - length].append(held)
    return [held for group in contents.values() for held in group]


def configurations(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: pieces})`` covering a histogram of lengths exactly.

    The search ends when no configuration fills a sequence any more or most
    pieces are covered.  The rest is packed by best fit on a histogram
    made so many times smaller that it stays under ``BEST_FIT_PIECES``; its
    sequences are used that many times, and the remainders go round again.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    demand = np.array([histogram[int(n)] for n in lengths], dtype=np.int64)
    open_ = demand.copy()
    used: list[tuple[int, dict[int, int]]] = []
    n_priced = PRICED_LENGTHS
    while open_.sum() > LEFT_TO_BEST_FIT * demand.sum():
        lag = open_ / demand
        priced = np.argsort(-lag, kind="stable")[: min(n_priced, np.count_nonzero(open_))]
        # lag decides only between equally full configurations: all of it together weighs less than one token
        values = lengths[priced] * (1 + lag[priced] / (2 * capacity))
        most = np.maximum(1, open_[priced] // 10)
        taken = best_configuration(values, lengths[priced], most, capacity)
        if sum(int(lengths[priced[k]]) * n for k, n in taken.items()) < capacity:
            if n_priced >= MOST_PRICED_LENGTHS:
                break
            n_priced *= 2
            continue
        times = max(1, min(int(open_[priced[k]]) // n for k, n in taken.items()) // 2)
        for k, n in taken.items():
            open_[priced[k]] -= n * times
        used.append((times, {int(lengths[priced[k]]): n for k, n in taken.items()}))
    left = {int(n): int(c) for n, c in zip(lengths, open_) if c}
    while left:
        scale = -(-sum(left.values()) // BEST_FIT_PIECES)
        part = {n: c // scale for n, c in left.items() if c >= scale}
        used += [(scale, dict(held)) for held in best_fit(part, capacity)]
        left = {n: c % scale for n, c in left.items() if c % scale}
    return used


class Places:
    """Where the r-th piece of a length goes: a run of ranks per length and configuration."""

    def __init__(self, used: list[tuple[int, dict[int, int]]]):
        runs, ranks, sequence = [], Counter(), 0
        for times, held in used:
            offset = 0
            for length, n in held.items():
                runs.append((length, ranks[length], n, sequence, offset))
                ranks[length] += n * times
                offset += n * length
            sequence += times
        runs.sort()
        self.length, self.rank, self.n, self.sequence, self.offset = np.array(runs, dtype=np.int64).reshape(-1, 5).T
        self.n_sequences = sequence

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = np.searchsorted(self.length * (1 << 44) + self.rank, length * (1 << 44) + rank, side="right") - 1
        since = rank - self.rank[k]
        return self.sequence[k] + since // self.n[k], self.offset[k] + since % self.n[k] * length


def id_width(ranks: str) -> int:
    """Bytes that hold any id of a vocabulary."""
    return 2 if ranks.count("\n") < 65_000 else 4


def _pieces(ranks: str, capacity: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks)
        end = END_ID.to_bytes(4, "little")
        kind = f"<u{id_width(ranks)}"
        at = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, "text"):
            rows, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                encoded = encoder.encode(text.as_py() or "") + end
                start, total = 0, len(encoded) // 4
                stop = total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    part = encoded[4 * start : 4 * stop]
                    rows.append((at, doc_id, piece, start, stop - start, zlib.crc32(part)))
                    at += 1
                    if with_ids:
                        ids.append(np.frombuffer(part, dtype="<u4").astype(kind).tobytes())
                    start, stop = stop, stop + capacity
            columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["at", "doc_id", "piece", "start", "length", "ids_crc32"]
            if rows:
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, type=pa.binary())] * with_ids, names=names + ["ids"] * with_ids)

    return cut


def _placed(places: Places, names: list[str]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's place in sequences of at most ``capacity`` tokens, using few sequences.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  A document is its token ids and an end id, 0.  Only a document
    longer than a sequence is cut, into full sequences after a first piece that
    takes the remainder.  Returns a row per piece: ``doc_id, piece, start``
    (ids of the document before it), ``length, ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``sequence_id, offset`` (its place
    there), and with ``with_ids`` also ``ids``, as little-endian unsigned numbers
    of 16 bits, or of 32 for vocabularies that need them.

    A null text counts as empty and gives the end id alone.  Repeated rows and
    null ids are packed like any other.  ``ranks_file`` is read where this is
    called and sent to the workers.
    """
    with open(ranks_file) as f:
        ranks = f.read()
    cut = _pieces(ranks, capacity, with_ids)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialize(texts.mapInArrow(cut, PIECE + ", ids binary" * with_ids), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per length
    places = Places(configurations(histogram, capacity))
    # ranks within a length: within a share of its pieces first, then by the sizes of the shares before
    shares = 1 + sum(histogram.values()) // ROWS_PER_RANKING
    shared = pieces.drop("ids").withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = shared.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = (
        shared.withColumn("within", within)
        .join(sizes.select("length", "share", before.alias("before")), ["length", "share"])
        .withColumn("rank", F.col("before") + F.col("within") - 1)
    )
    names = ["at", "doc_id", "piece", "start", "length", "ids_crc32"]
    placed = ranked.select(*names, "rank").mapInArrow(_placed(places, names), PIECE + ", sequence_id long, offset long")
    # ids wait in the saved table while their pieces are placed
    return (placed.join(pieces.select("at", "ids"), "at") if with_ids else placed).drop("at")


def packed_sequences(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, n_tokens, doc_ids, starts, ids``.

    ``ids`` holds the sequence's token ids as little-endian unsigned numbers of
    16 bits, or of 32 for vocabularies that need them; ``doc_ids`` and ``starts``
    tell which document begins where.
    """
    placed = pack_documents(docs, ranks_file, capacity, with_ids=True)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))  # at most capacity tokens
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("starts"),
        F.expr("aggregate(parts, cast('' AS binary), (all, x) -> concat(all, x.ids))").alias("ids"),
    )

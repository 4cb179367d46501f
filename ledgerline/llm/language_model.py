"""Scoring texts with pair counts, the frequent ones held in a log-frequency Bloom filter.

A text is a chain of words between two boundaries.  Each link takes the
probability ``(count of the pair + PRIOR * share of the word) / (count of the
word before + PRIOR)``, so all that can follow a word adds up to one.

Every pair of the training texts counts.  How often a frequent one occurs is
stored as a level, the logarithm of the count (base 2**0.25): the filter holds
the pair with every level up to its own, and a reader probes level after level
until one is missing.  The filter and the common words are broadcast and have a
bound that doesn't depend on the corpus: a word or pair enters when it makes up
at least ``1 / MOST_GRAMS`` of all tokens.  Links that need any other count are
dealt out by their hash to buckets, whose number grows with the corpus.  A
bucket holds all occurrences of its links, counts those in training texts
exactly, and sends each text its share of the score back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, mix64, split_words, text_slices
from ledgerline.session import materialize

MOST_GRAMS = 1 << 21
WORD_BITS = np.uint64(22)
PAIR = np.uint64((1 << 44) - 1)
LOG_BASE = 0.25 * np.log(2.0)
BITS_PER_ENTRY = 14
HASHES = 5
#: Pairs that one task adds up.
PAIRS_PER_BUCKET = 2_000_000
BYTES_PER_WORD = 6
#: Occurrences of a word that its share of all tokens weighs as much as.
PRIOR = 2000.0
#: Stands before and after each text.
BOUNDARY = np.uint64(0)


class LogFrequencyFilter:
    """Approximate counts of 64-bit keys; never below the stored level, rarely above it."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, first_level: int):
        self.first_level, levels = first_level, self.level(counts)
        self.n_bits = max(64, int((levels - first_level + 1).sum()) * BITS_PER_ENTRY)
        bits = np.zeros(self.n_bits, dtype=bool)
        level = np.full(len(keys), first_level)
        while len(keys):
            for place in self._places(keys, level):
                bits[place] = True
            more = level < levels
            keys, levels, level = keys[more], levels[more], level[more] + 1
        self.bits = np.packbits(bits)

    @staticmethod
    def level(counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(np.maximum(counts, 1)) / LOG_BASE + 1e-9).astype(np.int64)

    @staticmethod
    def value(levels: np.ndarray) -> np.ndarray:
        """The middle of a level's counts."""
        return np.exp((levels - 0.5) * LOG_BASE)

    def _places(self, keys: np.ndarray, level: np.ndarray) -> Iterator[np.ndarray]:
        first = mix64(keys + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        second = mix64(first) | np.uint64(1)
        for k in range(HASHES):
            yield ((first + np.uint64(k) * second) % np.uint64(self.n_bits)).astype(np.int64)

    def _holds(self, keys: np.ndarray, level: np.ndarray) -> np.ndarray:
        held = np.ones(len(keys), dtype=bool)
        for place in self._places(keys, level):
            held &= (self.bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
        return held

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts, 0 where even the first level is missing."""
        level = np.full(len(keys), self.first_level - 1)
        open_ = np.arange(len(keys))
        while len(open_):
            open_ = open_[self._holds(keys[open_], level[open_] + 1)]
            level[open_] += 1
        return np.where(level >= self.first_level, self.value(level), 0.0)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 8 << 20):
        keys, n = np.unique(split_words(batch["text"]).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


@dataclass
class CommonWords:
    """The boundary and the words that make up at least ``1 / MOST_GRAMS`` of all tokens, by key."""

    keys: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word here, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


def chain(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with a boundary around each text, and the text that each link between two neighbours belongs to."""
    return np.insert(words.hashes, words.bounds, BOUNDARY), np.repeat(np.arange(len(words.bounds) - 1), words.counts() + 1)


def common_pairs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between two common words, and the packed pairs."""
    at = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
    return at, (found[at].astype(np.uint64) << WORD_BITS) | found[at + 1].astype(np.uint64)


def _pair_counts(shared, n_buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            pairs, n = np.unique(common_pairs(shared.value.find(chain(split_words(batch["text"]))[0]))[1], return_counts=True)
            bucket = (mix64(pairs) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            # counts fit into 20 bits unless one text alone repeats a pair a million times; those go in parts
            packed = pairs[order] | (np.minimum(n[order], (1 << 20) - 1).astype(np.uint64) << np.uint64(44))
            buckets, starts = np.unique(bucket[order], return_index=True)
            rows = [part.tobytes() for part in np.split(packed, starts[1:])] if len(packed) else []
            left = n - ((1 << 20) - 1)
            while (left > 0).any():
                k = np.flatnonzero(left > 0)
                rows += [(pairs[i] | (np.uint64(min(left[i], (1 << 20) - 1)) << np.uint64(44))).tobytes() for i in k]
                buckets = np.append(buckets, bucket[k])
                left -= (1 << 20) - 1
            yield pa.RecordBatch.from_arrays([pa.array(buckets, type=pa.int64()), pa.array(rows, type=pa.binary())], names=["bucket", "pairs"])

    return count


def _frequent_pairs(least: int):
    def add_up(group: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(group["pairs"].to_pylist()), dtype=np.uint64)
        pairs, where = np.unique(packed & PAIR, return_inverse=True)
        n = np.bincount(where, weights=packed >> np.uint64(44)).astype(np.int64)
        return pa.table({"pair": pairs[n >= least].view(np.int64), "n": n[n >= least]})

    return add_up


@dataclass
class Model:
    """What the workers need; its size is bounded by ``MOST_GRAMS``."""

    common: CommonWords
    pairs: LogFrequencyFilter
    denominator: float  # of a word's share of all tokens
    buckets: int  # for links to common words
    rare_buckets: int  # for links to other words

    def gain(self, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """What the count of a pair adds to the log10 share of its second word, before the first word's part."""
        return np.log10(1 + pair * self.denominator / (PRIOR * (word + 0.5)))


def learn(training: DataFrame) -> tuple[Model, int]:
    """The model and the number of all tokens."""
    n_texts = training.count()
    counted = training.select("text").mapInArrow(_word_counts, "key long, n long")
    vocabulary = materialize(counted.groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    n_words, n_distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    least = max(2, -(-total // MOST_GRAMS))
    held = vocabulary.where(F.col("n") >= least).toPandas()  # at most MOST_GRAMS
    keys, counts = np.append(held.key.to_numpy().view(np.uint64), BOUNDARY), np.append(held.n.to_numpy(), n_texts)
    common = CommonWords(keys[np.argsort(keys)], counts[np.argsort(keys)])
    context = training.sparkSession.sparkContext
    packed = training.select("text").mapInArrow(
        _pair_counts(context.broadcast(common), 1 + total // PAIRS_PER_BUCKET), "bucket long, pairs binary"
    )
    frequent = packed.groupBy("bucket").applyInArrow(_frequent_pairs(least), "pair long, n long").toPandas()  # at most MOST_GRAMS
    held_pairs = LogFrequencyFilter(
        frequent.pair.to_numpy().view(np.uint64), frequent.n.to_numpy(), int(LogFrequencyFilter.level(np.array([least]))[0])
    )
    rare = total - int(counts.sum())
    return Model(common, held_pairs, total + 0.5 * (distinct + 1), 1 + total // PAIRS_PER_BUCKET, 1 + rare // PAIRS_PER_BUCKET), total


#: Rows of one slice of texts: its table ``docs``, or links in one bucket.  ``texts`` has twice the text's place in the slice, plus 1 if held out.
LINKS = "bucket long, slice long, docs binary, texts binary, links binary, before binary"
#: What a bucket sends back to a slice, by text; ``logs`` and ``known`` only for rarer words.
PARTS = "slice long, docs binary, texts binary, gain binary, logs binary, known binary"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, gain double"


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    names, types = zip(*(x.split() for x in schema.split(", ")))
    kinds = [pa.int64() if t == "long" else pa.binary() for t in types]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=list(names))


def _score(shared):
    """Scores what the broadcast counts tell, and deals out the other links."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        slice_id = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text", 4 << 20):
            words, n = split_words(batch["text"]), batch.num_rows
            linked, of_text = chain(words)
            found = model.common.find(linked)
            counts = np.where(found >= 0, model.common.counts[found], 0)
            known = counts[1:] > 0
            sums = lambda values: np.bincount(of_text, weights=values, minlength=n).astype(np.float64)  # whole numbers where there are no links
            gain = -np.log10(1 + counts[:-1] / PRIOR)  # 0 for rarer words, whose bucket adds it
            at, pairs = common_pairs(found)
            distinct, where = np.unique(pairs, return_inverse=True)
            stored = model.pairs.counts(distinct)[where]
            seen = np.minimum(stored, np.minimum(counts[at], counts[at + 1]))
            gain[at] += model.gain(seen, counts[at + 1])
            waiting = np.ones(len(of_text), dtype=bool)
            waiting[at[stored > 0]] = False
            docs = pa.table(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()), "held_out": batch["held_out"], "n_tokens": words.counts() + 1,
                    "n_known": sums(known).astype(np.int64), "logs": sums(np.where(found[1:] >= 0, np.log10(counts[1:] + 0.5), 0.0)), "gain": sums(gain),
                }
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema) as stream:
                stream.write_table(docs)
            rows = [(-1 - slice_id, slice_id, sink.getvalue().to_pybytes(), None, None, None)]
            texts = (2 * of_text + np.asarray(batch["held_out"].to_pylist(), dtype=np.int64)[of_text]).astype(np.uint32)
            # 42 bits of the word before and the place of the common word after it
            at = np.flatnonzero(waiting & (found[1:] >= 0))
            links = (mix64(linked[at]) >> WORD_BITS << WORD_BITS) | found[at + 1].astype(np.uint64)
            rows += _dealt(slice_id, (mix64(links) % np.uint64(model.buckets)).astype(np.int64), texts[at], links, None)
            at = np.flatnonzero(found[1:] < 0)
            bucket = model.buckets + (mix64(linked[at + 1]) % np.uint64(model.rare_buckets)).astype(np.int64)
            rows += _dealt(slice_id, bucket, texts[at], linked[at + 1], linked[at])
            yield from _rows(rows, LINKS).to_batches()
            slice_id += 1

    return score


def _dealt(slice_id: int, bucket: np.ndarray, texts: np.ndarray, links: np.ndarray, before: np.ndarray | None) -> Iterator[tuple]:
    order = np.argsort(bucket, kind="stable")
    buckets, starts = np.unique(bucket[order], return_index=True)
    for k, a, b in zip(buckets.tolist(), starts, [*starts[1:], len(order)]):
        part = order[a:b]
        yield k, slice_id, None, texts[part].tobytes(), links[part].tobytes(), None if before is None else before[part].tobytes()


def _count_links(shared):
    """Counts the links of a bucket in training texts and adds up what they give each text."""

    def count(group: pa.Table) -> pa.Table:
        model: Model = shared.value
        slices = group["slice"].to_pylist()
        if group["docs"][0].is_valid:
            return _rows([(k, docs, None, None, None, None) for k, docs in zip(slices, group["docs"].to_pylist())], PARTS)
        parts = group["texts"].to_pylist()
        texts = np.frombuffer(b"".join(parts), dtype=np.uint32)
        trained = texts & 1 == 0
        links = np.frombuffer(b"".join(group["links"].to_pylist()), dtype=np.uint64)
        rare = group["before"][0].is_valid

        def counts(keys: np.ndarray) -> np.ndarray:
            _, where = np.unique(keys, return_inverse=True)
            return np.bincount(where, weights=trained)[where]

        if rare:
            before = np.frombuffer(b"".join(group["before"].to_pylist()), dtype=np.uint64)
            word, pair = counts(links), counts(mix64(before + mix64(links)))
            gain = model.gain(pair, word) - np.log10(1 + word / PRIOR)  # the word also comes before another
        else:
            gain = model.gain(counts(links), model.common.counts[(links & np.uint64((1 << 22) - 1)).astype(np.int64)])
        rows, end = [], 0
        for k, part in zip(slices, parts):
            start, end = end, end + len(part) // 4
            own = texts[start:end] >> 1
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            add = lambda values: np.add.reduceat(values[start:end], first)
            more = (add(np.log10(word + 0.5)).tobytes(), add((word > 0).astype(np.int64)).astype(np.uint32).tobytes()) if rare else (None, None)
            rows.append((k, None, own[first].tobytes(), add(gain).astype(np.float32).tobytes(), *more))
        return _rows(rows, PARTS)

    return count


def _add_up(group: pa.Table) -> pa.Table:
    """The texts of one slice with all parts of their scores."""
    rows = group.to_pylist()
    docs = pa.ipc.open_stream(next(r["docs"] for r in rows if r["docs"] is not None)).read_all()
    sums = {name: docs[name].to_numpy().copy() for name in ("n_known", "logs", "gain")}
    for r in rows:
        if r["texts"] is not None:
            at = np.frombuffer(r["texts"], dtype=np.uint32)
            sums["gain"][at] += np.frombuffer(r["gain"], dtype=np.float32)
            if r["logs"] is not None:
                sums["logs"][at] += np.frombuffer(r["logs"])
                sums["n_known"][at] += np.frombuffer(r["known"], dtype=np.uint32)
    return pa.table({name: sums.get(name, docs[name]) for name in docs.column_names})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log-probabilities of all texts under a model learnt from those not held out.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  ``held_out`` is a condition on its columns; null counts as false.
    Tokens are the words of a text in lower-case ASCII letters and one end.

    Returns one row per row of ``docs``: ``doc_id, held_out, n_tokens, n_known``
    (tokens that occur in training), ``train_tokens, base_score`` (a unigram
    model that adds a half to each exact count) and ``score`` (this model), both
    as log10 of the text's probability.  A null text is the end alone.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, total = learn(texts.where("NOT held_out"))
    # links are dealt out for all texts, of which those learnt from may be few
    size = F.octet_length("text")
    every, learnt = texts.agg(F.coalesce(F.sum(size), F.lit(0)), F.coalesce(F.sum(F.when(~F.col("held_out"), size)), F.lit(0))).first()
    more = -(-(every - learnt) // BYTES_PER_WORD // PAIRS_PER_BUCKET)
    model = replace(model, buckets=model.buckets + more, rare_buckets=model.rare_buckets + more)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    parts = texts.mapInArrow(_score(shared), LINKS).groupBy("bucket").applyInArrow(_count_links(shared), PARTS)
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(model.denominator))
    return parts.groupBy("slice").applyInArrow(_add_up, SCORED).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )

"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a sample of one
language.  Text of that language needs few phrases, text of another many, so
the language with the fewest phrases per symbol wins.  Samples are held as
suffix automata, which recognise every substring of a sample.  Texts are parsed
in blocks of ``BLOCK`` symbols, all blocks of a batch and all languages one
symbol further at a time.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import text_slices
from ledgerline.session import materialize

UNDETERMINED = "und"
BLOCK = 1024
#: Bytes of text parsed at a time; the working arrays take about 30 times as much.
TEXT_AT_ONCE = 2 << 20
#: Languages learnt at most, different texts of each, and the symbols kept of them, over all languages.
MOST_LANGUAGES = 250
SAMPLE_DOCUMENTS = 150
SAMPLE_SYMBOLS = 160_000
#: Symbols, the most frequent first, whose transitions are in a full table; those of all others are looked up among sorted keys.
TABLED = 62
PREDICTED = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("written", pa.bool_())])
SPACE, OTHER = 0, 1  # OTHER: a letter that no sample has


@dataclass
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # symbol of each code point
    letters: np.ndarray  # whether that code point is a letter
    step: np.ndarray  # flat table: state * TABLED + symbol -> next state, or -1
    keys: np.ndarray  # state * (number of symbols) + symbol of the other transitions, sorted
    targets: np.ndarray  # their next states
    openings: np.ndarray  # state after each symbol at the start of a phrase, by language; the first state where it is unknown
    roots: np.ndarray  # first state of each language
    phrase_bits: np.ndarray  # cost of pointing at a phrase of each language's sample

    def following(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Next states (languages by texts) after one symbol of each text, or -1."""
        found = self.step[state * TABLED + np.minimum(symbol, TABLED - 1)]
        rest = np.flatnonzero(symbol >= TABLED)
        if len(rest):
            keys = state[:, rest] * self.openings.shape[1] + symbol[rest]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found[:, rest] = np.where(self.keys[at] == keys, self.targets[at], -1)
        return found


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _collapse(symbols: np.ndarray) -> np.ndarray:
    """Runs of non-letters count as one space."""
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != SPACE) | (symbols[:-1] != SPACE)
    return symbols[keep]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions by state of the smallest automaton that accepts every substring."""
    step: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for symbol in symbols:
        state = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in step[at]:
            step[at][symbol] = state
            at = link[at]
        if at != -1:
            target = step[at][symbol]
            if longest[at] + 1 == longest[target]:
                link[state] = target
            else:  # split the target: its shorter substrings now end here too
                copy = len(step)
                step.append(dict(step[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at != -1 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return step


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from the columns ``text`` and ``lang``; rows with a null in either teach nothing.

    Texts of a language are dealt by a hash into ``SAMPLE_DOCUMENTS`` cells, and
    each cell gives the text with the smallest hash.  So every language is learnt
    from up to that many different texts, however often one is repeated.  Where
    there are more than ``MOST_LANGUAGES`` labels, those in the most cells are
    learnt, then those with the most rows.  ``SAMPLE_SYMBOLS`` bounds what is kept.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    cells = known.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_DOCUMENTS)).alias("cell")).agg(F.min("hash").alias("hash"), F.count(F.lit(1)).alias("n"))
    cells = materialize(cells, "language-samples")
    common = cells.groupBy("lang").agg(F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n"))
    taught = common.orderBy(F.desc("cells"), F.desc("n"), "lang").limit(MOST_LANGUAGES)
    drawn = known.join(F.broadcast(cells.join(taught, "lang", "left_semi").select("lang", "hash")), ["lang", "hash"], "left_semi")
    # a window of each text, placed by its hash, so that long texts don't crowd out others
    width = 4000
    start = 1 + F.pmod("hash", F.greatest(F.length("text") - width, F.lit(1)))
    rows = drawn.select("lang", F.substring("text", start.cast("int"), F.lit(width)).alias("text")).distinct().collect()
    samples: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, rows)):
        samples.setdefault(lang, []).append(text)
    # every letter of the samples has its own symbol
    frequent = Counter(c.lower()[0] for texts in samples.values() for text in texts for c in text if c.isalpha())
    number = {c: k + 2 for k, (c, _) in enumerate(frequent.most_common())}
    letters = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])
    symbols = np.full(len(letters), SPACE, dtype=np.int32)
    for c in np.flatnonzero(letters).tolist():
        symbols[c] = number.get(chr(c).lower()[0], OTHER)
    n_symbols, first = len(number) + 2, 0
    tables, keys, targets, openings, roots, bits = [], [], [], [], [], []
    for texts in samples.values():
        share = SAMPLE_SYMBOLS // len(samples)
        each = max(1, share // len(texts))
        sample = np.concatenate([_collapse(symbols[_code_points(text)])[: 2 * each] for text in texts])[:share]
        automaton = suffix_automaton(sample.tolist())
        state = np.repeat(np.arange(len(automaton)), [len(x) for x in automaton])
        symbol = np.array([c for x in automaton for c in x], dtype=np.int64)
        target = np.array([t for x in automaton for t in x.values()], dtype=np.int32) + first
        table, tabled = np.full((len(automaton), TABLED), -1, dtype=np.int32), symbol < TABLED
        table[state[tabled], symbol[tabled]] = target[tabled]
        tables.append(table.ravel())
        keys.append(((state + first) * n_symbols + symbol)[~tabled])
        targets.append(target[~tabled])
        opening = np.full(n_symbols, first, dtype=np.int32)
        opening[symbol[state == 0]] = target[state == 0]
        openings.append(opening)
        roots.append(first)
        bits.append(np.log2(len(sample) + 2))
        first += len(automaton)
    if not samples:
        none = np.zeros(0, dtype=np.int64)
        return LanguageModel([], symbols, letters, none, none, none, np.zeros((0, n_symbols), dtype=np.int64), none, none)
    key = np.append(np.concatenate(keys), np.iinfo(np.int64).max)  # never empty
    target, order = np.append(np.concatenate(targets), -1), np.argsort(key)
    return LanguageModel(
        list(samples), symbols, letters, np.concatenate(tables), key[order], target[order], np.stack(openings), np.array(roots, dtype=np.int64), np.array(bits)
    )


def count_phrases(model: LanguageModel, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases of each block (a row of symbols, ``lengths`` of them valid) in each language."""
    order = np.argsort(-lengths, kind="stable")
    live = np.searchsorted(-lengths[order], -np.arange(blocks.shape[1]), side="left")  # blocks longer than t
    columns = np.ascontiguousarray(blocks[order].T)
    n = len(model.languages)
    state = np.repeat(model.roots, len(blocks)).reshape(n, -1).astype(np.int64)
    phrases = np.ones((n, len(blocks)), dtype=np.int32)
    for t in range(int(lengths.max(initial=0))):
        k = live[t]
        symbol = columns[t, :k]
        following = model.following(state[:, :k], symbol)
        ended = following < 0
        phrases[:, :k] += ended
        state[:, :k] = np.where(ended, model.openings[:, symbol], following)  # the symbol opens the next phrase
    out = np.empty_like(phrases)
    out[:, order] = phrases
    return out


def _language_of(shared) -> Callable[[Column], Column]:
    """A function of a text column: ``lang_pred``, ``score`` and whether the text has a letter (``written``)."""

    def language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            whole = pa.RecordBatch.from_arrays([column], names=["text"])
            parts = [part for batch in text_slices(iter([whole]), "text", TEXT_AT_ONCE) for part in predict(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], type=PREDICTED)

    def predict(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        model: LanguageModel = shared.value
        texts = [_code_points(x or "") for x in batch["text"].to_pylist()]
        written = np.array([bool(model.letters[x].any()) for x in texts])
        known = written & bool(model.languages)
        coded = [_collapse(model.symbols[x]) if k else x[:0].astype(np.int64) for x, k in zip(texts, known)]
        lengths = np.array([len(x) for x in coded])
        n_blocks = -(-lengths // BLOCK)
        flat = np.zeros((int(n_blocks.sum()), BLOCK), dtype=np.int32)
        of_text = np.repeat(np.arange(len(coded)), n_blocks)
        first = np.cumsum(n_blocks) - n_blocks
        for x, at in zip(coded, first):
            flat.reshape(-1)[at * BLOCK : at * BLOCK + len(x)] = x
        valid = np.minimum(lengths[of_text] - (np.arange(len(flat)) - first[of_text]) * BLOCK, BLOCK)
        names, scores = np.full(len(coded), UNDETERMINED, dtype=object), np.zeros(len(coded))
        if len(flat):
            phrases = count_phrases(model, flat, valid)
            bits = np.stack([np.bincount(of_text, weights=p, minlength=len(coded)) for p in phrases], axis=1) * model.phrase_bits
            best = bits.argmin(axis=1)
            names[known] = np.array(model.languages, dtype=object)[best[known]]
            scores[known] = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)[known]
        columns = [pa.array(names, type=pa.string()), pa.array(scores), pa.array(written)]
        yield pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "written"])

    # not repeatable in the optimizer's eyes, so that a condition on the result doesn't compute it twice
    return F.arrow_udf(language, "lang_pred string, score double, written boolean").asNondeterministic()


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each text, learnt from ``labelled`` (columns ``text, lang``).

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id, lang_pred`` and
    ``score``, the weight of that language among all when each phrase costs
    the bits that point at it (0 to 1).  A null text, one without a letter, or
    a model without languages gives ``und`` and 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _language_of(model)("text").alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def drop_unidentified(docs: DataFrame, labelled: DataFrame, label: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has a language; all columns stay.

    Only texts that are null or have no letter go.  That also holds where
    ``labelled`` names no language, as in raw text.  ``label`` may name a column
    of ``docs`` whose nulls are then filled with the language found.
    """
    model = learn_languages(labelled)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    taken = [f"_{k}" for k in range(len(docs.columns))]  # docs may have a column of any name
    text = F.col(taken[docs.columns.index("text")])
    found = docs.toDF(*taken).withColumn("found", _language_of(docs.sparkSession.sparkContext.broadcast(model))(text)).where("found.written")
    return found.select(
        *(F.coalesce(k, "found.lang_pred").alias(name) if name == label else F.col(k).alias(name) for k, name in zip(taken, docs.columns))
    )

"""Packing, mixing, language, scoring, personal data, licences and token counts on small made-up texts."""

import math
import os
import re
import time
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from support_llm import words

from ledgerline.llm.exact_duplicates import drop_exact_duplicates
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm import language_model, languages, licenses, mixing, packing, personal_data, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, length long"
FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")

# made-up texts, with nulls, empty and repeated rows
ROWS = [
    (1, "The  River ran low. <|endoftext|> The river", "en", "b"), (2, None, "en", "a"), (3, "", None, None), (4, "river " * 5000, "en", None),
    (5, "der Fluss war leer und der Fluss war kalt", "de", "a"), (5, "der Fluss war leer und der Fluss war kalt", "de", "a"),
    (None, "the river was cold and the river was low", "en", "b"), (6, " \t1234 !!", "de", "c"), (7, "x" * 50_000, None, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 7) for r in ROWS], SCHEMA)


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = Counter((d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [0])) for d, t, *_ in ROWS)
    rows = packing.pack_documents(docs, RANKS, with_ids=True).collect()
    wide = lambda ids: np.frombuffer(ids, "<u2").astype("<u4")
    assert all(zlib.crc32(wide(r.ids).tobytes()) == r.ids_crc32 and len(wide(r.ids)) == r.length for r in rows)
    once = [r for r in rows if r.doc_id not in (5,)]
    for doc_id in {r.doc_id for r in once}:
        ids = b"".join(r.ids for r in sorted((r for r in once if r.doc_id == doc_id), key=lambda r: r.piece))
        assert (doc_id, tuple(wide(ids).tolist())) in want
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and sum(ends.values()) == sum(len(ids) * n for (_, ids), n in want.items())
    sequences = packing.packed_sequences(docs, RANKS).collect()
    assert {r.sequence_id: len(wide(r.ids)) for r in sequences} == dict(ends)


@pytest.mark.parametrize("scale", [1, 50])
def test_configurations_cover_the_histogram_with_little_waste(scale):
    rng = np.random.default_rng(1)
    histogram = {int(k): int(n) * scale for k, n in Counter(np.minimum(2048, rng.lognormal(6, 1.2, 5000).astype(int) + 1).tolist()).items()}
    used, covered = packing.configurations(histogram), Counter()
    for times, held in used:
        assert sum(length * n for length, n in held.items()) <= 2048
        covered.update({length: n * times for length, n in held.items()})
    assert covered == histogram
    assert sum(times for times, _ in used) <= 1.01 * sum(k * n for k, n in histogram.items()) / 2048 + 1


def test_mix_meets_targets(spark):
    rows = [(k, " ".join(["w"] * (1 + k % 9)), None, None if k % 4 == 3 else "abc"[k % 4], 0) for k in range(4000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), [5, 2, 1], share=1.5, max_epochs=2.0).collect()
    by_target = {}
    for r in mix:
        assert r.size == 1 + r.doc_id % 9 and r.taken in (0, r.size, 2 * r.size)
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(target for _, target in by_target) == pytest.approx(1.5 * sum(r.size for r in mix))
    assert all(abs(sum(taken) - target) <= 20 and target <= 2 * size for (size, target), taken in by_target.items())


def test_mix_of_odd_rows(docs):
    rows = mixing.mix_sources(docs, [5, 2, 1], share=1.5).collect()
    assert sorted((r.doc_id or 0, r.size) for r in rows) == sorted((d or 0, len(words(t))) for d, t, *_ in ROWS)
    assert mixing.repeat_documents(docs, [1]).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_languages_of_odd_rows(docs):
    got = {(r.doc_id, r.lang_pred) for r in languages.identify_languages(docs, docs).collect()}
    assert {(2, "und"), (3, "und"), (6, "und"), (5, "de"), (None, "en")} <= got
    assert {r.lang_pred for r in languages.identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_scripts_with_many_letters_are_told_apart(spark):
    # made-up words; the two Chinese-like and the two Korean-like languages share most letters
    scripts = {"a": (0x61, 26), "b": (0x430, 32), "c": (0x3B1, 24), "d": (0x627, 20), "e": (0x4E00, 300), "f": (0x4E60, 300), "g": (0xAC00, 300), "h": (0x20000, 300)}
    pick, rows = np.random.default_rng(5), []
    for lang, (first, n) in scripts.items():
        vocabulary = ["".join(chr(first + int(c)) for c in pick.integers(0, n, 4)) for _ in range(150)]
        rows += [(100 * (ord(lang) - 97) + k, " ".join(pick.choice(vocabulary, 60)), lang, None, 0) for k in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    held_out = F.col("doc_id") % 4 == 2
    got = languages.identify_languages(docs.where(held_out), docs.where(~held_out)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {d: lang for d, _, lang, *_ in rows if d % 4 == 2}


def test_only_texts_without_letters_are_dropped(spark):
    rows = [(1, "\U0001f600 12", "en"), (2, "\U00020000", None), (3, None, "en"), (None, "plain words", None), (4, "- 7", "en"), (5, "more words", "en"), (5, "!", None)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA)
    for labelled in (docs, docs.where("lang IS NULL")):
        left = languages.drop_unidentified(docs, labelled)
        assert left.columns == docs.columns
        assert sorted((r.doc_id or 0, r.text, r.source) for r in left.collect()) == [(0, "plain words", "s"), (2, "\U00020000", "s"), (5, "more words", "s")]


def test_a_language_of_few_repeated_texts_is_learnt(spark):
    # made-up: three Finnish-looking texts, each stored 2,000 times, beside many English-looking ones and one label that reads "und"
    finnish = ["joki oli kylmä ja matala", "talo seisoi mäen päällä yksin", "hän käveli hiljaa metsän läpi"]
    rows = [(k, finnish[k % 3], "fi") for k in range(6000)] + [(k, f"the river was cold and low on day {k} of the long winter", "en") for k in range(200)]
    rows += [(1, "zzxq zzxq qqzx zxqz", "und")]
    labelled = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA)
    asked = spark.createDataFrame([(1, "hän käveli mäen päällä", None, "s", 1), (2, "the winter was cold", None, "s", 1), (3, "zzxq qqzx", None, "s", 1)], SCHEMA)
    filled = languages.drop_unidentified(asked, labelled, label="lang")
    assert {r.doc_id: r.lang for r in filled.collect()} == {1: "fi", 2: "en", 3: "und"}
    assert {r.lang for r in languages.drop_unidentified(asked, labelled).collect()} == {None}


def test_callers_columns_survive_dropping_and_mixing(spark):
    names = ["doc_id", "text", "source", "same", "_same", "times", "name", "time", "_Time"]
    rows = [(d, t, "s", "a", "b", "c", "d", "e", "f") for d, t in ((1, "one text here"), (1, "one text here"), (2, "ONE text here"), (None, "Alone"), (None, "one text here"))]
    docs = spark.createDataFrame(rows, names)
    for left in (drop_exact_duplicates(docs), drop_near_duplicates(docs), mixing.repeat_documents(docs, [1])):
        assert left.columns == names and {tuple(r)[3:] for r in left.collect()} == {("a", "b", "c", "d", "e", "f")}
    assert sorted((r.doc_id or 0, r.text) for r in drop_exact_duplicates(docs).collect()) == [(0, "Alone"), (2, "ONE text here")]


def test_held_out_language_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    got = languages.identify_languages(docs.where(held_out), docs.where(~held_out)).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97


def test_scores_match_counts_and_beat_the_baseline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    counts = Counter(w for d, ws in texts.items() if d % 5 != 1 or d < 0 for w in [*ws, None])
    total = sum(counts.values())
    for d, ws in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*ws, None])
        assert rows[d].base_score == pytest.approx(base, rel=1e-9) and rows[d].train_tokens == total
        assert (rows[d].n_tokens, rows[d].n_known) == (len(ws) + 1, sum(w in counts for w in [*ws, None]))
    held_out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_every_pair_counts_however_rare(spark, monkeypatch):
    """Also where few words and pairs are frequent enough to be broadcast."""
    monkeypatch.setattr(language_model, "MOST_GRAMS", 40)
    pick = np.random.default_rng(3)
    texts = {k: " ".join(f"w{int(x)}" for x in pick.zipf(1.4, 30) if x < 500) for k in range(200)} | {900: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    chains = {k: ["", *words(t), ""] for k, t in texts.items()}
    trained = [c for k, c in chains.items() if k % 5 != 1]
    pairs, counts = Counter(p for c in trained for p in zip(c, c[1:])), Counter(w for c in trained for w in c[1:])
    total, prior = sum(counts.values()), language_model.PRIOR
    share = lambda w: (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))
    for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect():
        links = list(zip(chains[r.doc_id], chains[r.doc_id][1:]))
        want = sum(math.log10((pairs[a, b] + prior * share(b)) / (counts[a] + prior)) for a, b in links)
        # frequent pairs are known to a level of the filter, a factor of 2**0.125 at most
        frequent = sum(pairs[p] >= total / 40 for p in links)
        assert r.score == pytest.approx(want, abs=1e-4 + 0.04 * frequent)


def test_personal_data(spark):
    # made-up addresses and numbers
    text = "Write to ana.b@mail.example.org or +1 (555) 010-7788; host 10.20.30.40, card 4111 1111 1111 1111, not 300.1.1.1."
    more = [(k, f"reach me at u{k}.x@site.example.com or +1 (555) 010-{1000 + k} from 10.0.{k}.7 today", None, None, 0) for k in range(60)]
    rows = spark.createDataFrame([(900, text, None, None, 0), (901, None, None, None, 0), (902, "call 555-010-7788 now", None, None, 0), *more], SCHEMA)
    got = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    assert (got[900].n_email, got[900].n_ip, got[900].n_card, got[900].n_phone) == (1, 1, 1, 1)
    for part in got[900].base_spans.split(","):
        kind, start, end = part.split(":")
        assert text[int(start) : int(end)] in ("ana.b@mail.example.org", "+1 (555) 010-7788", "10.20.30.40", "4111 1111 1111 1111")
    assert set(got[900].base_spans.split(",")) <= set(got[900].spans.split(",")) and got[901].spans == ""
    assert got[902].spans == "phone:5:17" and got[902].base_spans == ""


def test_spelt_out_addresses_in_texts_without_digits(spark):
    # made-up addresses
    forms = ["jane at example dot org", "jane (at) example.org", "jane[at]example[dot]org", "jane @ example.org"]
    plain = ["We met at noon. Dot was late at the house.", "Look at the dot on the map at home"]
    texts = [f"You can write to {form} about the garden" for form in forms] + plain
    more = [f"reach me at {a}{b}.x@site.example.com or {a}{b}@example.org about the {b} house" for a in "klmnopqr" for b in ("ann", "bob", "eve", "joe")]
    rows = spark.createDataFrame([(k, t, None, None, 0) for k, t in enumerate(texts + more)], SCHEMA)
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows).collect()}
    assert [got[k] for k in range(len(texts))] == [f"email:17:{17 + len(form)}" for form in forms] + ["", ""]


def test_licences(spark):
    mit = licenses.TEMPLATES["MIT"][1]
    changed = re.sub("free of charge", "free of any charge", mit).replace("sublicense, ", "")
    texts = [None, "", "no licence here", "é Released under the MIT License. Ä", "Intro. " + changed + " The end.", "Licensed under CC BY-NC 4.0. " * 3]
    rows = licenses.find_licenses(spark.createDataFrame([(k, t, None, None, 0) for k, t in enumerate(texts)], SCHEMA)).collect()
    assert Counter((r.doc_id, r.license) for r in rows) == {(3, "MIT"): 1, (4, "MIT"): 1, (5, "CC-BY-NC-4.0"): 3}
    short, long = (next(r for r in rows if r.doc_id == k) for k in (3, 4))
    assert texts[3][short.start : short.end] == "Released under the MIT License." and short.coverage == 1
    assert texts[4][long.start : long.end] == changed and 0.9 < long.coverage < 1


def named_licences(spark, texts):
    rows = licenses.find_licenses(spark.createDataFrame([(k, t, None, None, 0) for k, t in enumerate(texts)], SCHEMA)).collect()
    return [[r.license for r in sorted(rows, key=lambda r: r.start) if r.doc_id == k] for k in range(len(texts))]


def test_related_licences_keep_their_names(spark):
    """Every notice and whole text gets its own name; relatives that aren't listed get none."""
    listed = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    assert named_licences(spark, [f"Some words. {text} More words." for _, text in listed]) == [[name] for name, _ in listed]
    unlisted = ["Released under the BSD License.", "Licensed under CC BY-SA 3.0.", "Licensed under the Apache License, Version 1.1."]
    start = licenses.TEMPLATES["BSD-3-Clause"][0].split("1.")[0]  # says nothing about the clauses
    assert named_licences(spark, [*unlisted, start]) == [[]] * 4


def test_short_notices_with_a_changed_word(spark):
    texts = ["Released under an MIT License.", "released under the MIT License", "(Released under the MIT License!)", "# Published under the MIT License", "Released under the MIT, License"]
    assert named_licences(spark, texts) == [["MIT"]] * 5


def test_token_counts_match_best_segmentation(docs):
    vocabulary = token_counts.read_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))

    def tokens(word):  # every segmentation's best, without sharing
        text = "▁" + word
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            options = [(best[a][0] + vocabulary[text[a:end]], best[a][1] + 1) for a in range(max(0, end - 64), end) if text[a:end] in vocabulary]
            best.append(max(options, key=lambda o: o[0]) if options else (best[-1][0] - 1e3, best[-1][1] + len(text[end - 1].encode())))
        return best[-1][1]

    got = Counter((r.doc_id, r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, vocabulary).collect())
    assert got == Counter((d, len((t or "").split()), sum(map(tokens, (t or "").split()))) for d, t, *_ in ROWS)


def test_long_spelt_out_addresses_are_found_whole(spark):
    # made-up addresses
    known = [f"write to user{k}.name@mail{k}.example.org or call +1 555 010 {1000 + k} today" for k in range(60)]
    asked = [
        "ask jane.doe [at] mail [dot] example [dot] org about it", "jane_doe-smith (at) mail (dot) example (dot) com",
        "ask " + "jane." * 12 + "doe at example dot org now",
    ]
    rows = spark.createDataFrame(list(enumerate([*asked, *known])), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows).collect()}
    for k, text in enumerate(asked[:2]):
        start, end = text.index("jane"), max(text.find(e) + 3 for e in ("org", "com"))
        assert got[k] == f"email:{start}:{end}"


def test_hosts_without_a_name_before_them_are_no_addresses():
    for text in ("@example.org", "at example.org", " " * 50 + "@example.org", "x" * 100 + "@example.org"):
        spans = personal_data.all_spans(text, personal_data.pattern_spans(text), personal_data.SemiMarkovField())
        assert spans == ([(0, 0, len(text))] if text[0] == "x" else [])


def test_a_long_text_of_addresses_takes_seconds():
    text = " ".join(f"u{k}@example.org" for k in range(60_000))
    start = time.monotonic()
    found = personal_data.all_spans(text, personal_data.pattern_spans(text), personal_data.SemiMarkovField())
    assert len(found) == 60_000 and time.monotonic() - start < 20

"""Exact and near duplicates of texts and vectors against brute force."""

import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from support_llm import lower_ascii, near_text_groups, smallest_reachable

from ledgerline.llm.components import connected_components
from ledgerline.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from ledgerline.llm.near_duplicates import SKETCH_WORDS, drop_near_duplicates, halvings, near_duplicates, odd_sketch
from ledgerline.llm.vector_duplicates import linked_pairs, near_duplicate_vectors

DOCS = "doc_id long, text string, digest string, component string"

# made-up texts: case variants, white space, nulls, repeated rows
TEXTS = [
    (1, "Red Fox"), (2, "red fox"), (3, "red  fox"), (4, None), (5, ""), (6, "É"), (7, "é"), (7, "é"),
    (8, "RED FOX"), (None, "red fox"), (None, "only here"), (9, " "), (10, "x" * 200_000), (11, "X" * 200_000),
]


def documents(spark, rows):
    return spark.createDataFrame([(*r, "other", "columns") for r in rows], DOCS)


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")])
def test_exact_duplicates(spark, digest):
    """Also with a digest that many different texts share."""
    options = {"digest": digest} if digest else {}
    got = exact_duplicates(documents(spark, TEXTS), **options).collect()
    texts = [lower_ascii(t or "") for _, t in TEXTS]
    best = {t: max((d for d, x in TEXTS if lower_ascii(x or "") == t and d is not None), default=None) for t in texts}
    want = [(d, best[t], texts.count(t), d == best[t]) for (d, _), t in zip(TEXTS, texts)]
    key = lambda r: tuple((x is not None, x) for x in r[:3])
    assert sorted([tuple(r)[:4] for r in got], key=key) == sorted(want, key=key)


def test_dropping_exact_duplicates_keeps_rows_whole(spark):
    docs = documents(spark, TEXTS)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:9]) for r in left.collect()) == [
        (0, "only here"), (3, "red  fox"), (5, ""), (6, "É"), (7, "é"), (8, "RED FOX"), (9, " "), (11, "X" * 9),
    ]


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(159, 39), (7, 7), (None, 3), (500, 499)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    whole = [e for e in edges if None not in e]
    nodes = {n for a, b in whole if a != b for n in (a, b)}
    assert got == smallest_reachable(nodes, [e for e in whole if e[0] != e[1]])


def near_texts():
    """Made-up texts: edited copies of several bases, chains of edits, shared halves, and odd rows."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(5))
    docs, base = {}, [[word() for _ in range(80)] for _ in range(6)]
    for k in range(180):
        text = list(base[k % 6])
        for _ in range(pick.choice([0, 1, 1, 2, 3, 5])):
            text[pick.randrange(80)] = word()
        docs[k + 10] = pick.choice([" ", "\n", "  "]).join(text)
    drift = list(base[0])
    for k in range(30):  # each step stays close to the one before
        drift[(7 * k) % 80] = word()
        docs[k + 300] = " ".join(drift)
    for k in range(90):  # half of the words are shared by all
        docs[k + 400] = " ".join(base[1][:40] + [word() for _ in range(40)])
    docs |= {1: None, 2: "", 3: " \t", 4: "two words", 5: "Two  WORDS", 6: "a b c d e", 7: "A b c d e", 8: "one"}
    return docs


def test_near_duplicates_match_brute_force(spark):
    docs = near_texts()
    got = near_duplicates(documents(spark, list(docs.items()))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_text_groups(docs)
    assert len(got) == len(docs) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_band_groups_are_searched_in_blocks(spark, monkeypatch):
    from ledgerline.llm import near_duplicates as module

    monkeypatch.setattr(module, "SMALL_GROUP", 4)
    monkeypatch.setattr(module, "BLOCK_CLASSES", 16)
    docs = near_texts()
    got = near_duplicates(documents(spark, list(docs.items()))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_text_groups(docs)


def test_near_duplicates_on_stored_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    want = near_text_groups({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == want
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {d for d, (_, c) in want.items() if d == c}


def test_operators_accept_empty_tables_and_repeated_rows(spark):
    none = documents(spark, [])
    assert exact_duplicates(none).count() == near_duplicates(none).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    again = near_duplicates(documents(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "other")]))
    assert sorted(map(tuple, again.collect()), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (None, 1, None, True), (None, 2, 1, False)]


def test_rows_delivered_twice_stay_once(spark):
    docs = documents(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (1, "A b c d e f"), (2, "other words"), (3, "")])
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        assert sorted(r.doc_id for r in drop(docs).collect()) == [1, 2, 3]


def vector_groups(rows, threshold):
    """Links and components of (vec_id, vector, label) rows by comparing all pairs in double precision."""
    good = [(k, np.array(v, dtype=np.float64)) for k, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = [
        (i, j)
        for n, (i, a) in enumerate(good)
        for j, b in good[n + 1 :]
        if rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= threshold
    ]
    count = [sum(k in link for link in links) for k in range(len(rows))]
    groups = smallest_reachable([r[0] for r in rows], [(rows[i][0], rows[j][0]) for i, j in links])
    return sorted((r[0], n, groups[r[0]]) for r, n in zip(rows, count))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(k, [float(np.float32(x)) for x in centres[k % 12] + rng.normal(size=16) * rng.choice([0.05, 0.25, 0.4])], int(k % 3)) for k in range(240)]
    rows += [(300 + k, rows[5][1], 2) for k in range(4)] + [(310, [0.0] * 16, 1), (311, None, 1), (312, [float("nan")] * 16, 1), (313, rows[1][1], None)]
    rows += [(314, [None] + rows[1][1][1:], 1), (315, rows[1][1][:8], 1), (316, [], 1), (317, [float("inf")] + [0.0] * 15, 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    for block_rows in (4096, 16, 2):  # in the smallest, some blocks are empty
        got = near_duplicate_vectors(table, 0.93, block_rows).collect()
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == vector_groups(rows, 0.93)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_rounded_products_lose_no_pair_near_the_threshold():
    rng = np.random.default_rng(5)
    a = rng.normal(size=(300, 24)) * rng.choice([1e-6, 1.0, 1e6], size=(300, 1))
    b = a / np.linalg.norm(a, axis=1)[:, None] + rng.normal(size=(300, 24)) * 0.07
    for threshold in (-0.2, 0.3, 0.93):
        cosine = (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)[None, :]
        got = {(int(i), int(j)) for p, q in linked_pairs(a, b, threshold) for i, j in zip(p, q)}
        assert got == set(zip(*(x.tolist() for x in np.nonzero(cosine >= threshold))))


@pytest.mark.parametrize("size", [7, 70, 511, 590, 1020, 5000])
def test_sketches_of_linked_sets_differ_in_few_bits(size):
    rng = np.random.default_rng(size)
    for _ in range(50):  # the least similar sets that still count: 3 of 4 shingles in common
        union = rng.integers(0, 2**63, size=4 * (size // 3), dtype=np.uint64)
        common, rest = union[: 3 * (size // 3)], union[3 * (size // 3) :]
        cut = rng.integers(0, len(rest) + 1)
        sets = [np.unique(np.concatenate((common, part))) for part in (rest[:cut], rest[cut:])]
        halved = [int(halvings(np.int64(len(x)))) for x in sets]
        level = max(halved)
        a, b = (odd_sketch(x, h).reshape(2, SKETCH_WORDS)[level - h] for x, h in zip(sets, halved))
        most = sum(map(len, sets)) / 7 / 2**level
        assert np.bitwise_count(a ^ b).sum() <= most + (6 * most**0.5 if level else 0)

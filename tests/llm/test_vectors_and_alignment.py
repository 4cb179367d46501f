"""Vector codes, inner-product search and token alignment against plain versions on small odd inputs."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import queries
from ledgerline.llm.inner_products import Bucket, top_inner_products
from ledgerline.llm.token_alignment import align_tokens, shared_cuts
from ledgerline.llm.vector_codes import compress_vectors

BYTE_LEVEL_FILE = "byte_bpe_50k.json"  # the vocabulary of the rank file, for another library
VECTORS = "vec_id long, embedding array<float>, label int, vector string, codes int, length double"


def some_vectors(n: int, seed: int) -> list[tuple]:
    """Made-up vectors: clusters, exact copies, ties, very different lengths, and unusable ones."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(5, 16))
    rows = []
    for i in range(n):
        v = centres[i % 5] + 0.05 * draw.normal(size=16) if i % 7 else np.round(draw.normal(size=16))
        rows.append((i, (v * (1 + i % 3)).astype(np.float32).tolist(), None if i % 11 == 0 else i % 3))
    rows += [(n + i, rows[3][1], 1) for i in range(40)]
    rows += [(n + 50, None, 1), (n + 51, [1.0, None] + [0.0] * 14, 1), (n + 52, [math.nan] * 16, None), (n + 53, [math.inf] * 16, 0)]
    rows += [(n + 100, [0.0] * 16, 2)]
    return [(*r, "x", 1, 0.5) for r in rows]


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    good = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return sorted((i, label, [math.floor(scale * x) for x in v]) for i, v, label, *_ in good if i is not None) if good else []


def plain_codes(rows: list[tuple], n_parts=8, n_entries=16, rounds=6) -> dict:
    """Every part compared with every entry in every round."""
    whole = [(i, label, [tuple(v[k : k + len(v) // n_parts]) for k in range(0, len(v), len(v) // n_parts)]) for i, label, v in rows]
    books = [[parts[p] for _, _, parts in whole[:n_entries]] for p in range(n_parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: (gap(part, books[p][e]), e))
    for _ in range(rounds):
        held = [[[] for _ in book] for book in books]
        for _, _, parts in whole:
            for p, part in enumerate(parts):
                held[p][nearest(p, part)].append(part)
        books = [[tuple(sum(c) // len(h) for c in zip(*h)) if h else old for h, old in zip(hs, book)] for hs, book in zip(held, books)]
    found = {i: ([nearest(p, x) for p, x in enumerate(parts)], label) for i, label, parts in whole}
    errors = {i: sum(gap(x, books[p][found[i][0][p]]) for p, x in enumerate(parts)) for i, _, parts in whole}
    by_label = Counter()
    for i, (_, label) in found.items():
        by_label[label] += errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (codes, errors[i], by_label[label], digest) for i, (codes, label) in found.items()}


def test_vector_codes_equal_a_full_rescan(spark):
    rows = some_vectors(200, 1)
    got = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert {r.vec_id: (r.codes, r.error, r.label_error, r.codebooks_sha256) for r in got} == plain_codes(usable(rows, 4096))


def test_vector_codes_of_few_or_no_vectors(spark):
    assert compress_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    rows = [r for r in some_vectors(200, 1) if r[0] in (1, 2)]
    got = compress_vectors(spark.createDataFrame(rows + rows[:1], VECTORS))
    assert [r.error for r in got.collect()] == [0, 0, 0]


def plain_top(rows: list[tuple], every: int, k: int) -> set:
    out = set()
    for q, _, v in rows:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, _, w in rows if i != q)
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("bucket_rows", [65_536, 10])
def test_inner_products_equal_brute_force(spark, bucket_rows):
    rows = some_vectors(300, 2)
    got = top_inner_products(spark.createDataFrame(rows, VECTORS).repartition(4), F.col("vec_id") % 10 == 0, bucket_rows=bucket_rows)
    assert {tuple(r) for r in got.collect()} == plain_top(usable(rows, 256), 10, 5)


def test_inner_products_of_few_or_no_vectors(spark):
    every = F.col("vec_id") >= 0
    assert top_inner_products(spark.createDataFrame([], VECTORS), every).count() == 0
    rows = some_vectors(10, 3)[:3]
    got = top_inner_products(spark.createDataFrame(rows, VECTORS), every)
    assert {tuple(r) for r in got.collect()} == plain_top(usable(rows, 256), 1, 5)


def test_components_never_hide_a_near_vector():
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(500, 8)) + np.array([3.0] + [0.0] * 7)
    bucket = Bucket(np.arange(500), vectors)
    unit = vectors / bucket.lengths[:, None]
    for q in unit[:50]:
        near = set(np.flatnonzero(unit @ q >= 0.97).tolist())
        assert near <= set(bucket.near(q, 0.97).tolist())


def test_cuts_are_the_ends_that_both_sides_share():
    draw = np.random.default_rng(5)
    for _ in range(300):
        lengths = draw.integers(1, 40, size=draw.integers(1, 4))
        ends = lengths.cumsum()
        a, b = (np.unique(np.concatenate((ends, draw.integers(1, ends[-1] + 1, size=draw.integers(0, 40))))) for _ in range(2))
        found = shared_cuts(a, b, np.searchsorted(a, ends))
        assert a[found].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


# made-up texts with odd spaces, names of special tokens, several scripts, and copies
TEXTS = [
    None, "", " ", "   ", "  a  b c\n\nd\te  ", "<|endoftext|> </s> <s> <0x41> <unk>", "a▁b", "日本語のテキスト 中文 ñandú é 😀😀 ",
    " x  y\x85z\x1c w", "x" * 3000 + " it's 'll don't ", "it 's a ' s' t\r\n x", "\x00 a ​ b﻿", "ﬁ ½ K", "the cat sat on the mat", "the cat sat on the mat",
    "the mat " * 2000,
]


def plain_alignment(texts: list[str | None], a_file: str, b_file: str) -> list[tuple]:
    """Whole texts encoded in one go, and an owner for each byte."""
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            found.append(None)
            continue
        encoded, pieces = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        # the letters of a byte-level token stand for one byte each
        a_ends = list(accumulate(len(a.id_to_token(i)) for i in encoded.ids))
        b_ends = list(accumulate(1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in pieces))
        assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
        owner = lambda ends: [k for k, (s, e) in enumerate(zip([0, *ends], ends)) for _ in range(s, e)]
        links = [(encoded.ids[i], pieces[j]) for i, j in dict.fromkeys(zip(owner(a_ends), owner(b_ends)))]
        counts.update(links)
        shared, groups, i, j = sorted(set(a_ends) & set(b_ends)), [], 0, 0
        for end in shared:
            to_i, to_j = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, encoded.ids[i:to_i])) + "|" + ",".join(map(str, pieces[j:to_j])))
            i, j = to_i, to_j
        found.append((len(encoded.ids), len(pieces), links, ";".join(groups)))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [
        (0, 0, 0, 0, 0, 0, "", "") if f is None
        else (f[0], f[1], f[3].count("|"), len(f[2]), sum(counts[x] == highest[x[1]] for x in f[2]), sum(counts[x] for x in f[2]), hashlib.sha256(f[3].encode()).hexdigest(), f[3])
        for f in found
    ]


def test_alignment_equals_whole_texts_byte_by_byte(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks, pieces = os.path.join(folder, queries.RANKS_FILE), os.path.join(folder, queries.PIECES_FILE)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, row string, pairs int")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs.repartition(3), ranks, pieces, with_groups=True).collect()}
    assert got == dict(enumerate(plain_alignment(TEXTS, os.path.join(folder, BYTE_LEVEL_FILE), pieces)))
    assert align_tokens(docs.limit(0), ranks, pieces).count() == 0

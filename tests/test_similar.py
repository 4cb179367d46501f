"""Nearly equal product names against a comparison of every two names."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerline.functions.names import name_key_text
from ledgerline.operators.similar import similar_products
from ledgerline.plans import from_folder

CATALOG = "Id long, Name string, Category string, Brand string, Color string, Material string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def every_pair(rows) -> set:
    groups = defaultdict(set)
    for i, name, category, brand, *_ in rows:
        if None not in (i, name, category, brand) and name_key_text(name):
            groups[category, brand].add((i, name_key_text(name)))
    found = {}
    for listed in groups.values():
        for a, x in listed:
            for b, y in listed:
                if a < b and abs(len(x) - len(y)) <= max(len(x), len(y)) // 10 and (d := edits(x, y)) <= max(len(x), len(y)) // 10:
                    found[a, b] = min(d, found.get((a, b), d))
    return {(*pair, d) for pair, d in found.items()}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_catalogs_match_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    want = every_pair(map(tuple, from_folder.product_catalog(spark, data).collect()))
    assert {tuple(r) for r in from_folder.similar_products(spark, data).collect()} == want


def test_names_of_any_length_match_brute_force(spark):
    # made-up names of 1 to 70 characters, each with copies a few edits away, with accents and astral letters
    draw = random.Random(7)
    rows = []
    for k in range(120):
        name = "".join(draw.choice("ab cé\U00020000") for _ in range(draw.choice([1, 5, 9, 10, 17, 18, 19, 20, 27, 30, 45, 70])))
        for copy in range(4):
            letters = list(name)
            for _ in range(draw.randint(0, len(name) // 9 + 1)):
                at = draw.randrange(len(letters) + 1)
                letters[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "é"])
            rows.append((10 * k + copy, "".join(letters), draw.choice("cd"), "b", None, None))
    rows += rows[:20] + [(None, "a", "c", "b", None, None), (5000, None, "c", "b", None, None), (5001, " ", "c", "b", None, None)]
    found = {tuple(r) for r in similar_products(spark.createDataFrame(rows, CATALOG)).collect()}
    assert found == every_pair(rows) and len({d for *_, d in found}) > 4
    assert similar_products(spark.createDataFrame([], CATALOG)).count() == 0

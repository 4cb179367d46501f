"""Plain-Python versions of the corpus operators' results, for small inputs."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    return WORD.findall(lower_ascii(text or ""))


def smallest_reachable(nodes, links) -> dict:
    """Union-find: the smallest node of each node's component."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def shingles(text: str | None) -> frozenset:
    w = words(text)
    if len(w) < 5:
        return frozenset([tuple(w)] if w else [])
    return frozenset(tuple(w[k : k + 5]) for k in range(len(w) - 4))


def near_text_groups(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """``doc_id -> (n_shingles, component)`` by comparing every two documents that share a shingle."""
    sets = {d: shingles(t) for d, t in docs.items()}
    holders: dict = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = smallest_reachable(docs, links)
    return {d: (len(sets[d]), groups[d]) for d in docs}

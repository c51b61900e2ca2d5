from collections import defaultdict
from itertools import combinations
import random

import pytest
import xxhash

from tests.llm.rows import documents, odd_documents, prose
from threadlens.llm import covering
from threadlens.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_close_pair_shares_a_table(radius):
    tables = covering.covering_tables(radius)
    for flipped in combinations(range(64), min(radius, 2)):
        assert any(set(flipped) <= set(free) for _, free in tables)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_exactly_the_close_fingerprints(spark, radius):
    draw = random.Random(radius)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for centre in list(prints)[:6]:  # crowds around a few fingerprints
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))))
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint bigint")
    links = [tuple(r) for r in covering.near_links(frame, radius).collect()]
    back = {s: p for p, s in signed.items()}
    assert all((back[a] ^ back[b]).bit_count() <= radius for a, b in links)
    close = [(signed[a], signed[b]) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= radius]
    assert slow_components(links, back) == slow_components(close, back)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(n, n + 1) for n in range(60)] + [(1000, 1000 + n) for n in range(1, 200)] + [(5, 5), (7, 6)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 0), **dict.fromkeys(range(1001, 1200), 1000)}


def test_documents_match_brute_force(spark):
    texts = [prose(n, 60) for n in range(40)]
    texts += [t.replace("ta", "TA", 1) for t in texts[:5]] + [texts[0] + " end"] * 3 + ["", None, " ", "a b", "A b"]
    docs = documents(spark, [(n + 10, t) for n, t in enumerate(texts)])
    got = {r.doc_id: r for r in covering.near_duplicates(docs).collect()}
    want = {n + 10: slow_fingerprint(t) for n, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == want
    links = [(a, b) for a, b in combinations(want, 2) if (want[a] ^ want[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in got.items()} == slow_components(links, want)


def test_odd_rows_and_empty_table(spark):
    got = covering.near_duplicates(odd_documents(spark)).collect()
    assert len(got) == 11
    assert {r.component_id for r in got if r.fingerprint == 0} == {1}
    assert covering.near_duplicates(documents(spark, [(1, "x")]).limit(0)).count() == 0

"""Repeated passages and near-duplicates against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from scorewell.llm import simhash
from scorewell.llm.components import connected_components
from scorewell.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages


def brute_force_removal(rows, width):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[i : i + width]) for _, w in words for i in range(len(w) - width + 1))
    result = []
    for name, w in words:
        gone = [False] * len(w)
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i : i + width])] > 1:
                gone[i : i + width] = [True] * width
        kept = b" ".join(a for a, g in zip(w, gone) if not g)
        result.append((name, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def removal(df, width):
    rows = remove_repeated_passages(df, width).collect()
    for row in rows:
        assert hashlib.sha256(row.kept_text.encode()).hexdigest() == row.kept_sha256
    return sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows], key=str)


@pytest.mark.parametrize("period,residues", DIFFERENCE_COVERS.items())
def test_covers_hold_every_difference(period, residues):
    assert {(a - b) % period for a in residues for b in residues} == set(range(period))


@pytest.mark.parametrize("width", [4, 11, 35])
def test_repeated_passages_of_any_offset(documents, odd_texts, width):
    chance = random.Random(width)
    passage = [f"p{i}" for i in range(width + 3)]
    texts = list(odd_texts[:8])
    for _ in range(40):
        text = [f"w{chance.random()}" for _ in range(chance.randrange(60))]
        at = chance.randrange(len(text) + 1)
        text[at:at] = passage[chance.randrange(4) : chance.randrange(width - 2, width + 4)]
        texts.append(" ".join(text))
    texts.append("a b " * 40)
    ids = [None, 3, 3, *range(3, len(texts))]
    assert removal(documents(texts, ids), width) == brute_force_removal(list(zip(ids, texts)), width)


def test_repeated_passages_over_several_blocks(documents, monkeypatch):
    from scorewell.llm import substring_dedup

    monkeypatch.setattr(substring_dedup, "BLOCK_ROWS", 3)
    shared = " ".join(f"s{i}" for i in range(40))
    texts = [f"{'pad ' * (i % 5)}{shared} end{i}" if i % 3 else f"own{i} words" for i in range(60)]
    assert removal(documents(texts), 35) == brute_force_removal(list(enumerate(texts)), 35)


def brute_force_print(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force_components(prints, max_bits):
    """The smallest reachable position for each print."""
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits:
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    return [find(i) for i in range(len(prints))]


def test_fingerprints_and_groups(documents, odd_texts):
    chance = random.Random(5)
    texts = list(odd_texts)
    for _ in range(12):
        words = [f"w{chance.randrange(10**6)}" for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(words))
            words[chance.randrange(300)] = "Changed"
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(documents(texts)).collect()}
    prints = [brute_force_print(t) for t in texts]
    components = brute_force_components(prints, 3)
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components))}
    assert len(set(components)) < len(texts) - 12
    kept = {r.doc_id for r in simhash.keep_first_of_groups(documents(texts)).collect()}
    assert kept == set(components)


def test_one_row_of_each_group_stays_although_ids_repeat(documents):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    near = one + " more"
    rows = [(4, one), (4, one), (4, near), (4, two), (7, one), (None, one), (None, three), (None, three), (9, None), (8, "")]
    kept = simhash.keep_first_of_groups(documents([t for _, t in rows], ids=[i for i, _ in rows]))
    assert kept.columns == documents([]).columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert len(found) == 4 and (4, two) in found and (None, three) in found and (8, "") in found
    assert (4, one) in found or (4, near) in found


def test_more_fingerprints_let_more_blocks_agree():
    assert simhash.agreeing_blocks(10**6, 3) == simhash.AGREEING_BLOCKS < simhash.agreeing_blocks(10**12, 3)


@pytest.mark.parametrize("agreeing", [1, 3, 5])
def test_chains_and_large_cells_keep_every_link(spark, monkeypatch, agreeing):
    monkeypatch.setattr(simhash, "TILE", 8)
    chance = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(20):  # chains whose ends are far apart, and balls of many neighbours
        one = chance.getrandbits(64)
        for _ in range(25):
            prints.add(one)
            for _ in range(3):
                one ^= 1 << chance.randrange(64)
        prints.update(one ^ (1 << b) for b in range(0, 64, 3))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3, agreeing)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    found, wanted = {}, {}
    for p, component in zip(signed, brute_force_components(prints, 3)):
        found.setdefault(roots.get(p, p), set()).add(p)
        wanted.setdefault(component, set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_segment_counts_bound_the_distance():
    masks = simhash.grid_masks(3)
    assert len(masks) == 20
    covered = np.bitwise_or.reduce(np.array(masks, np.int64).view(np.uint64))
    assert covered == np.uint64((1 << 64) - 1)


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    rows = connected_components(links).collect()
    roots = {}
    for row in rows:
        roots.setdefault(row.root, set()).add(row.node)
    assert sorted(map(len, roots.values())) == [2, 301]
    assert connected_components(links.limit(0)).count() == 0


def test_empty_tables(documents):
    empty = documents([])
    assert remove_repeated_passages(empty).count() == 0
    assert simhash.simhash_groups(empty).count() == 0

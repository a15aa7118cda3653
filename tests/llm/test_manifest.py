"""The manifest against trees built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from scorewell.llm.dataset_manifest import verify_rows


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(level):
    """The top, and for each leaf its siblings up to it."""
    proofs, at = [""] * len(level), list(range(len(level)))
    while len(level) > 1:
        for i, node in enumerate(at):
            first = node - node % 3
            proofs[i] += "".join(level[first:node] + level[node + 1 : first + 3])
            at[i] = node // 3
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], proofs


def manifest(rows):
    """(id, leaf, subroot, root, digest of the proof) for rows (id, source, text)."""
    sources = {}
    for name, source, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        one = leaf(name, source, None, None if text is None else len(text), text)
        sources.setdefault(source, []).append((name, one))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: tree([one for _, one in sources[source]]) for source in order}
    root, above = tree([trees[source][0] for source in order])
    return {
        (name, one, trees[source][0], root, digest(proof + rest))
        for source, rest in zip(order, above)
        for (name, one), proof in zip(sources[source], trees[source][1])
    }


@pytest.mark.parametrize("rise", [2, 7])
def test_manifest_equals_a_tree_built_by_hand(documents, odd_texts, rise):
    texts = [*odd_texts, *(f"text\n{i}" for i in range(45))]
    sources = [None, "", "żółw", "b", "b", "a b", *["hot"] * (len(texts) - 6)]
    ids = [None, *range(100, 99 + len(texts))]
    docs = documents(texts, ids, sources).withColumn("received_text", F.replace("text", F.lit("\n"), F.lit("")))
    found = verify_rows(docs, rise=rise).collect()
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == manifest(zip(ids, sources, texts))
    changed = {name for name, text in zip(ids, texts) if "\n" in (text or "")}
    assert {r.doc_id for r in found if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in found) and len(found) == len(texts)


def test_missing_text_differs_from_an_empty_one(documents):
    docs = documents([None, "", "x"]).withColumn("received_text", F.coalesce("text", F.lit("")))
    assert {r.doc_id: r.verified for r in verify_rows(docs).collect()} == {0: False, 1: True, 2: True}


def test_repeated_rows_and_a_single_row(documents):
    docs = documents(["a", "a", "b"], [1, 1, 1]).withColumn("received_text", F.col("text"))
    assert [r.verified for r in verify_rows(docs).collect()] == [True] * 3
    (one,) = verify_rows(docs.where("text = 'b'")).collect()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest("")


def test_empty_table(documents):
    assert verify_rows(documents([]).withColumn("received_text", F.col("text"))).collect() == []

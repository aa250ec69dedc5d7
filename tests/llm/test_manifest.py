import hashlib

import pytest
from pyspark.sql import functions as F

from orderhouse.llm import manifest
from orderhouse.llm.manifest import dataset_manifest, folded_root, proof_digest, row_digest
from tests.llm.rows import documents

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout):
    """The top digest and each node's neighbours on the way there, by plain recursion."""
    if len(nodes) <= 1:
        return nodes[0], [""]
    runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
    top, above = tree([sha("".join(run)) for run in runs], fanout)
    return top, ["".join(run[:i] + run[i + 1 :]) + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def expected(rows, fanout):
    groups = {}
    for doc_id, text, source in rows:
        groups.setdefault(source, []).append((doc_id, leaf_of(doc_id, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf for _, leaf in sorted(groups[name])], fanout) for name in names}
    root, above = tree([trees[name][0] for name in names], fanout)
    return sorted(
        (doc_id, leaf, trees[name][0], root, sha(proof + above[g]))
        for g, name in enumerate(names)
        for (doc_id, leaf), proof in zip(sorted(groups[name]), trees[name][1])
    )


def found(docs):
    proofs = dataset_manifest(docs, COLUMNS, keep=["doc_id", "text"])
    assert proofs.where(~folded_root(F.col("leaf"), F.col("proof")).eqNullSafe(F.col("root"))).count() == 0
    return sorted(tuple(r) for r in proofs.select("kept.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect())


@pytest.mark.parametrize("bits", [1, 4])
def test_proofs_equal_a_recursive_tree(spark, monkeypatch, bits):
    """With one bit a digit, blocks hold eight nodes, so the larger groups need several levels of them."""
    monkeypatch.setattr(manifest, "FANOUT_BITS", bits)
    monkeypatch.setattr(manifest, "FANOUT", 1 << bits)
    monkeypatch.setattr(manifest, "BLOCK", (1 << bits) ** manifest.LEVELS)
    sources = ["big"] * 150 + ["é"] * 17 + ["z"] * 16 + [None] * 2 + [""] + [f"s{i:02}" for i in range(20)]
    texts = [None if i % 11 == 0 else "" if i % 7 == 0 else f"Text {i % 5} ü" for i in range(len(sources))]
    docs = documents(spark, texts, sources).repartition(5)
    assert found(docs) == expected([(i, text, source) for i, (text, source) in enumerate(zip(texts, sources))], 1 << bits)


def test_small_and_odd_tables(spark):
    docs = documents(spark, ["word " * 100_000], ["a"])
    [(_, leaf, subroot, root, proof)] = found(docs)
    assert leaf == subroot == root and proof == sha("")
    assert found(docs.where("false")) == []
    twice = found(docs.unionByName(docs))
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0][2] == sha(leaf * 2)
    nulls = docs.select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    assert [row[1] for row in found(docs.unionByName(nulls).where("doc_id is null"))] == [sha("---")]


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = documents(spark, [f"Text {i}" for i in range(40)], ["a", "b"] * 20)
    proofs = dataset_manifest(docs, COLUMNS, keep=COLUMNS)
    # Made-up tampering: one text is altered after the manifest was written.
    text = F.when(F.col("kept.doc_id") == 7, "text 7").otherwise(F.col("kept.text"))
    now = row_digest(F.col("kept.doc_id"), F.col("kept.source"), text)
    wrong = proofs.where(folded_root(now, F.col("proof")) != F.col("root"))
    assert [row[0] for row in wrong.select("kept.doc_id").collect()] == [7]

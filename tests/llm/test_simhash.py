import itertools

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderhouse.llm.components import connected_components
from orderhouse.llm.simhash import anchors, drop_near_duplicates, fingerprint_links, near_duplicate_groups, text_fingerprint
from tests.llm.rows import DOCUMENTS, documents, prose


def plain_fingerprint(text):
    words = text.lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(nodes, linked):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in itertools.combinations(sorted(nodes), 2):
        if linked(a, b):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    return {node: root(node) for node in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", " \n", "One", "one two three", "A b c d", *prose(5, 60), "again and again " * 50]:
        assert text_fingerprint(text.encode(), 4) == plain_fingerprint(text)
    assert text_fingerprint(None, 4) == 0


@pytest.mark.parametrize("max_bits", [2, 3, 4, 5, 7])
def test_close_fingerprints_share_an_anchor(max_bits):
    rng = np.random.default_rng(max_bits)
    first = rng.integers(0, 1 << 63, 300, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False)) for _ in first]
    second = first ^ np.array(flips, np.uint64)
    homes, visits = anchors(first, max_bits, False), anchors(second, max_bits, True)
    assert all(set(home) & set(visit) for home, visit in zip(homes, visits))


def test_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-(1 << 62), 1 << 62, 20)
    values = {int(c) ^ sum(1 << int(b) for b in rng.choice(60, rng.integers(0, 6), replace=False)) for c in centres for _ in range(12)}
    edges = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4)
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    expected = plain_components(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {v: found.get(v, v) for v in values} == expected


def test_anchors_are_never_broadcast(spark, capsys):
    # To the planner, such a small table stays small when each row visits dozens of anchors.
    fingerprint_links(spark.range(100).select(F.xxhash64("id").alias("fp"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(70)] + [(200, 100)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(71)}, 100: 100, 200: 100}


def test_groups_and_kept_documents_with_odd_rows(spark):
    long, other = prose(2, 3000)
    texts = [other, long, long + " end", long, None, "", "  ", other.upper(), "x"]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 1")).unionByName(
        spark.createDataFrame([(None, "x", None, 1, "x", 1), (None, "alone here", None, 1, "x", 1)], DOCUMENTS)
    )
    groups = near_duplicate_groups(docs)
    assert groups.count() == docs.count()
    found = {(row["doc_id"], row["component_id"]) for row in groups.collect()}
    assert found == {(0, 0), (7, 0), (1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (8, 8), (None, 8), (None, None)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in kept.collect()) == ["0", "1", "4", "8", "None", "None"]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, []).where("false")).count() == 0

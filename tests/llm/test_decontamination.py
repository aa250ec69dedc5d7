import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderhouse.llm import decontamination
from orderhouse.llm.decontamination import benchmark_matches, remove_contaminated, words_hit
from orderhouse.llm.suffix_array import SuffixArray
from tests.llm.rows import documents, prose


def plain_matches(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    text, hit, found = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        length = min(window, len(passage))
        parts = {tuple(passage[i : i + length]) for i in range(len(passage) - length + 1)} if length else set()
        for i in range(len(text)):
            if tuple(text[i : i + length]) in parts:
                hit.update(range(i, i + length))
                found.add(str(item))
    return len(text), len(hit), sorted(found)


def test_suffixes_are_in_order():
    words = np.random.default_rng(0).integers(0, 3, 400)
    index = SuffixArray(np.append(words, words[:90]), 32)
    suffixes = [tuple(index.words[i : i + 32]) for i in index.order]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("pass_chars", [10**6, 300])
def test_matches_equal_brute_force(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(decontamination, "PASS_CHARS", pass_chars)
    items = [*enumerate(prose(12, 30, seed=5)), (12, "Only Three words"), (13, None), (14, "..."), (15, "a a a a a a a a a a a a")]
    passage = items[3][1].split()
    clean = prose(6, 80, seed=6)
    texts = [
        *clean,
        clean[0] + " " + " ".join(passage[4:14]),
        " ".join(passage[:9]) + " break " + " ".join(passage[10:19]),
        ", ".join(passage).upper() + " " + items[4][1] + " " + items[3][1],
        "see ONLY-three/words!",
        "a " * 300,
        "",
        None,
        "ÄÖ漢 " * 5,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    match = benchmark_matches(benchmark, docs["text"])
    found = docs.select("doc_id", match.alias("m")).select("doc_id", "m.n_words", words_hit(F.col("m")).alias("hit"), "m.items")
    for row in found.collect():
        assert (row["n_words"], row["hit"], row["items"]) == plain_matches(texts[row["doc_id"]], items, 10)
    clean_ids = [row["doc_id"] for row in found.collect() if not row["hit"]]
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(clean_ids)


def test_empty_tables(spark):
    docs, benchmark = documents(spark, ["some words"]), spark.createDataFrame([], "item_id long, text string")
    assert remove_contaminated(docs, benchmark).count() == 1
    assert remove_contaminated(docs.where("false"), benchmark).count() == 0

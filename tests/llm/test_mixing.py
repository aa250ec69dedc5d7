from collections import Counter

from pyspark.sql import functions as F

from orderhouse.llm.mixing import SourceMix, _permuted, source_targets
from tests.llm.rows import documents, prose


def test_targets_are_reshared_until_none_is_above_its_limit(spark):
    sizes = {"a": 100, "b": 5000, "c": 10, "d": 0, None: 900}
    found = {
        row["source"]: row["target"]
        for row in source_targets(
            spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2
        ).collect()
    }
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in capped)
        share = {s: left * w / sum(w for t, w in weights.items() if t not in capped) for s, w in weights.items() if s not in capped}
        above = {s for s, target in share.items() if target > 2 * sizes[s]}
        if not above:
            break
        capped |= above
    expected = {s: share.get(s, 2 * sizes[s]) for s in sizes}
    assert all(abs(found[s] - expected[s]) < 1e-6 for s in sizes)


def test_permutation_hits_every_number_once(spark):
    for size in (1, 2, 7, 100):
        numbers = spark.range(size).select(_permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3)).alias("p"))
        assert sorted(row["p"] for row in numbers.collect()) == list(range(size))


def test_mix_comes_near_its_targets_and_repeats(spark):
    texts = prose(300, 90) + ["", None, " \n "]
    sources = [None if i % 10 == 9 else "hot" if i % 3 == 0 else f"s{i % 4}" for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    taken = SourceMix(docs, block_words=32, shard_slots=500).words_taken().collect()
    assert len(taken) == len(texts)
    assert all(row["taken"] <= 2 * row["size"] for row in taken)
    by_source = {}
    for row in taken:
        entry = by_source.setdefault(sources[row["doc_id"]], [0, row["target"]])
        entry[0] += row["taken"]
    assert all(abs(words - target) <= 0.05 * target + 64 for words, target in by_source.values())
    again = SourceMix(docs.repartition(5), block_words=32, shard_slots=500).words_taken().collect()
    assert sorted(taken) == sorted(again)


def test_mixed_texts_are_pieces_of_the_documents(spark):
    texts = [text.replace(" ", "\n", 3) for text in prose(40, 70)] + [None, "one"]
    mix = SourceMix(documents(spark, texts, ["a", "b"] * 21), block_words=16)
    mixed = mix.documents()
    assert mixed.columns == ["doc_id", "text", "source", "fp", "block", "labelled"]
    words = Counter()
    for row in mixed.collect():
        assert row["text"].strip() in texts[row["doc_id"]]
        words[row["doc_id"]] += len(row["text"].split())
    assert words == {row["doc_id"]: row["taken"] for row in mix.words_taken().collect() if row["taken"]}


def test_documents_taken_as_a_whole_stay_whole(spark):
    texts = [f" {text}\n" for text in prose(30, 70)]
    mixed = SourceMix(documents(spark, texts), share=2.0, block_words=16).documents().collect()
    assert sorted(row["text"] for row in mixed) == sorted(texts * 2)


def test_blocks_fill_every_slot_with_words_in_order(spark):
    texts = prose(40, 70) + [None, "one", " "]
    sources = ["a", "b", None] * 14 + ["a"]
    docs = documents(spark, texts, sources)
    mix = SourceMix(docs, block_words=16, shard_slots=50)
    blocks = mix.blocks().orderBy("shard", "slot").collect()
    assert [(row["shard"], row["slot"]) for row in blocks] == sorted((row["shard"], row["slot"]) for row in mix.slots.collect())
    # All but the last block of each of the three sources are full.
    assert len({(row["source"], row["text"]) for row in blocks if len(row["text"].split()) != 16}) <= 3
    for row in blocks:
        assert all(any(part in (text or "") for text, source in zip(texts, sources) if source == row["source"]) for part in row["text"].split("\n"))
    assert sum(len(row["text"].split()) for row in blocks) == sum(row["taken"] for row in mix.words_taken().collect())


def test_words_taken_equal_the_blocks_drawn(spark):
    texts = prose(25, 33)
    mix = SourceMix(documents(spark, texts, ["a", "b", "b", "b", "b"] * 5), block_words=8)
    uses = Counter((row["source_no"], row["block"]) for row in mix.slots.collect())
    taken = Counter()
    for row in mix.pieces().select("doc.doc_id", "start", "size", "source_no").distinct().collect():
        taken[row["doc_id"]] += sum(uses[row["source_no"], word // 8] for word in range(row["start"], row["start"] + row["size"]))
    assert {row["doc_id"]: row["taken"] for row in mix.words_taken().collect()} == {i: taken[i] for i in range(25)}


def test_empty_table(spark):
    mix = SourceMix(documents(spark, ["a"]).where("false"))
    assert mix.words_taken().count() == mix.documents().count() == mix.blocks().count() == 0

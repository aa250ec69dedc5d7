from pyspark.sql import functions as F

from orderhouse.llm.quartile_digest import digest, likeness, text_digest
from tests.llm.rows import documents, prose


def test_likeness_falls_with_the_size_of_an_edit(spark):
    texts = prose(30, 400, vocabulary=3000)
    rows = []
    for text, other in zip(texts, texts[1:]):
        words, others = text.split(), other.split()
        rows.append((text, " ".join(words[:380] + others[:20]), " ".join(words[:200] + others[:200]), other))
    table = spark.createDataFrame(rows, "a string, small string, half string, other string")
    near = lambda c: likeness(digest(F.col("a")), digest(F.col(c))).alias(c)
    for row in table.select(near("a").alias("same"), near("small"), near("half"), near("other")).collect():
        assert 1 == row["same"] > row["small"] > row["half"] > row["other"] >= 0


def test_short_texts_without_anything_in_common_are_not_alike(spark):
    for words in (5, 20, 60):
        texts = prose(40, words, vocabulary=3000)
        table = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
        found = sorted(row[0] for row in table.select(likeness(digest(F.col("a")), digest(F.col("b")))).collect())
        assert found[len(found) // 2] < 0.2


def test_likeness_of_missing_and_empty_digests(spark):
    rows = [("", ""), ("", "a"), ("some text", None), (None, None)]
    table = spark.createDataFrame(rows, "a string, b string")
    given = [F.when(F.col(c).isNotNull(), digest(F.col(c))) for c in ("a", "b")]
    assert [row[0] for row in table.coalesce(1).select(likeness(*given)).collect()] == [1.0, 0.0, None, None]


def test_digest_equals_plain_counting(spark):
    def mixed(triplet):
        value = int.from_bytes(triplet, "big") * 0x9E3779B1 % 2**32
        return (value ^ value >> 15) * 0x85EBCA77 % 2**32 >> 22

    for text in prose(3, 300) + ["abc", "äöü"]:
        data = text.encode()
        counts = [0] * 1024
        for i in range(len(data) - 2):
            counts[mixed(data[i : i + 3])] += 1
        edges = [sorted(counts)[i] for i in (256, 512, 768)]
        codes = "".join(format(sum(count > edge for edge in edges), "02b") for count in counts)
        assert text_digest(data)[2:] == format(int(codes, 2), "0512x")


def test_odd_texts(spark):
    texts = ["", None, "a", "ab", "abc", "é漢" * 9, "x" * 200_000, "", "x" * 200_000]
    found = [row["d"] for row in documents(spark, texts).orderBy("doc_id").select(digest(F.col("text")).alias("d")).collect()]
    assert found[0] == found[1] == found[7] and found[6] == found[8]
    assert found == [text_digest((text or "").encode()) for text in texts]
    assert len({len(d) for d in found}) == 1
    assert documents(spark, [""]).where("false").select(digest(F.col("text"))).count() == 0

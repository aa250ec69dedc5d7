import hashlib
import random
import struct
from math import floor, isfinite

from orderhouse.llm import vector_codes
from orderhouse.llm.vector_codes import VectorCodes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row string"


# Made-up vectors, with other columns named like ones that the operator uses inside.
def table(spark, vectors):
    return spark.createDataFrame([(i, v, i % 3, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def plainly_coded(vectors, rounds=2):
    """Codes, errors and codebooks by the definition, one distance at a time."""
    kept = {i: [floor(256 * x) for x in v] for i, v in enumerate(vectors) if v and all(x is not None and isfinite(x) for x in v)}
    size = len(next(iter(kept.values()))) // 16
    parts = {i: [v[p * size : (p + 1) * size] for p in range(16)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:64]] for p in range(16)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((apart(part, entry), e) for e, entry in enumerate(books[p]))
    for _ in range(rounds):
        found = {(i, p): nearest(p, parts[i][p])[1] for i in parts for p in range(16)}
        for p in range(16):
            for e in range(len(books[p])):
                members = [parts[i][p] for i in parts if found[i, p] == e]
                if members:
                    books[p][e] = [sum(column) // len(members) for column in zip(*members)]
    best = {i: [nearest(p, parts[i][p]) for p in range(16)] for i in parts}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    codes = {i: ("".join(f"{e:02x}" for _, e in found), sum(error for error, _ in found)) for i, found in best.items()}
    return codes, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_plain_distances(spark, monkeypatch):
    """Small blocks, so that every task has several; coarse values, so that distances tie."""
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 50)
    source = random.Random(3)
    vectors = [[source.choice([-0.5, -0.013, 0.0, 0.004, 0.25, source.random()]) for _ in range(32)] for _ in range(300)]
    vectors[10], vectors[11] = vectors[12], vectors[12]
    vectors[5], vectors[70] = None, []
    vectors[20] = [None, *vectors[20][1:]]
    vectors[21] = [float("nan"), *vectors[21][1:]]
    vectors[22] = [float("-inf"), *vectors[22][1:]]
    # The columns are stored as 32-bit numbers.
    exact = [v and [x if x is None else struct.unpack("f", struct.pack("f", x))[0] for x in v] for v in vectors]
    codes = VectorCodes(table(spark, vectors).repartition(3))
    result = codes.encoded()
    assert result.columns == ["vec_id", "label", "row", "code", "error"]
    found = {row["vec_id"]: (row["code"], row["error"]) for row in result.collect()}
    assert (found, codes.fingerprint()) == plainly_coded(exact)


def test_odd_tables(spark):
    assert VectorCodes(table(spark, [None, []])).encoded().count() == 0
    lone = VectorCodes(table(spark, [[0.5] * 16])).encoded().first()
    assert lone[3:] == ("00" * 16, 0)
    # Huge values are cut off, other lengths left out, dimensions that 16 does not divide shared out.
    mixed = VectorCodes(table(spark, [[3e38] * 20, [-3e38] * 20, [1.0] * 7])).encoded().collect()
    assert sorted(row["vec_id"] for row in mixed) == [0, 1] and all(row["error"] == 0 for row in mixed)

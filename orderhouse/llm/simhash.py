"""Near-duplicate groups by SimHash, linked through the anchors of a covering code.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes.  Two documents are linked if their fingerprints differ in
at most ``max_bits`` bits.

To find those pairs without comparing all fingerprints, the 64 bits are cut
into ``max_bits // 2 + 1`` blocks: two linked fingerprints differ in at most
one bit of some block.  In each block the anchors are the words of a covering
code: a Hamming code on fifteen bits (every word is within one bit of exactly
one code word) with the remaining bits as they are.  A fingerprint lives at
its nearest anchor and also visits every other anchor within the covering
radius plus the one bit allowed, so a linked pair always meets at an anchor.
"""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.common import stored
from orderhouse.llm.components import connected_components

CODE_BITS = 15
HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 17


def _shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words (or of all, if there are fewer)."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(length, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts.tolist(), last)], np.uint64)


def text_fingerprint(text: bytes | None, length: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned integer; 0 without words."""
    words = (text or b"").lower().split()
    votes, total = np.zeros(64, np.int64), 0
    for start in range(0, max(1, len(words) - length + 1) if words else 0, CHUNK):
        hashes = _shingle_hashes(words[start : start + CHUNK + length - 1], length)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a bigint (the 64 bits in two's complement)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(x, shingle_words) for x in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text.cast("binary"))


def _nearest_code_words(words: np.ndarray) -> np.ndarray:
    """Correct the low fifteen bits to the Hamming code word within one bit."""
    syndrome = np.zeros_like(words)
    for bit in range(CODE_BITS):
        syndrome ^= ((words >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
    flip = np.left_shift(np.uint64(1), np.maximum(syndrome, np.uint64(1)) - np.uint64(1))
    return np.where(syndrome > 0, words ^ flip, words)


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each block."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def anchors(fingerprints: np.ndarray, max_bits: int, visits: bool) -> list[np.ndarray]:
    """Anchor numbers of each fingerprint: the nearest per block, or all it has to visit."""
    found = []
    for number, (first, width) in enumerate(_blocks(max_bits)):
        word = (fingerprints >> np.uint64(first)) & np.uint64((1 << width) - 1)
        flips = [0, *(1 << bit for bit in range(width))] if visits else [0]
        near = np.stack([_nearest_code_words(word ^ np.uint64(flip)) for flip in flips], axis=1)
        found.append(near | np.uint64(number << 40))
    return [np.unique(row) for row in np.concatenate(found, axis=1).view(np.int64)]


def _anchors(column: str, max_bits: int, visits: bool) -> Column:
    @F.pandas_udf("array<long>")
    def of(values: pd.Series) -> pd.Series:
        return pd.Series(anchors(values.to_numpy(np.int64).view(np.uint64), max_bits, visits))

    return F.explode(of(column))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a > b``) that connect all fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has distinct values in the bigint column ``fp``.  Of the
    pairs that meet at an anchor, those that are both close to the anchor's
    smallest fingerprint are linked through it alone, so a dense group gives
    a star and not all its pairs.
    """
    if not 2 <= max_bits <= 7:
        raise ValueError("max_bits must be from 2 to 7: other distances need another code")
    near = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_bits
    homes = fingerprints.select(F.col("fp").alias("home"), _anchors("fp", max_bits, False).alias("anchor"))
    homes = homes.withColumn("hub", F.min("home").over(Window.partitionBy("anchor")))
    visitors = fingerprints.select("fp", _anchors("fp", max_bits, True).alias("anchor"))
    through_hub = (F.col("home") != F.col("hub")) & near("fp", "hub") & near("home", "hub")
    met = (visitors["anchor"] == homes["anchor"]) & (F.col("fp") != F.col("home")) & near("fp", "home") & ~through_hub
    # The planner doesn't see that a fingerprint has dozens of anchors; a merge join keeps them from being broadcast.
    return (
        visitors.join(homes.hint("merge"), met)
        .select(F.greatest("fp", "home").alias("a"), F.least("fp", "home").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id, ``fp`` (bigint) and ``component_id``.

    Documents are grouped if a chain of links joins them; ``component_id`` is
    the smallest id in the group.  Equal fingerprints count as one node, so a
    group of copies costs one comparison and not one per pair.  A null, empty
    or blank text has fingerprint 0 and is linked like any other.  Repeated
    rows each get their row; a null id stays null and never names a group, so
    a group with null ids only has a null ``component_id``.
    """
    marked = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints"
    )
    nodes = stored(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "nodes")
    linked = connected_components(fingerprint_links(nodes.select("fp"), max_bits))
    placed = nodes.join(linked, nodes["fp"] == linked["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(names, "component").select("fp", "component_id")
    return marked.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    All columns stay as they are.  Rows that repeat the kept id are dropped
    but for one.  Documents with a null id are kept, since nothing tells them
    apart.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("kept_id")).distinct()
    named = docs.join(kept, docs[id_col] == kept["kept_id"], "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(docs[id_col].isNull()))

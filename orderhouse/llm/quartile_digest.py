"""Fingerprints of documents that tell how alike two texts are.

Every three bytes in a row are hashed into one of ``BUCKETS`` buckets.  The
digest keeps, in two bits, which quarter of all buckets each bucket's count
belongs to, and the text's length on a logarithmic scale.  An edit changes a
few counts and so a few codes; texts without anything in common differ in as
many codes as chance would have it.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1024
# Text bytes counted at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 24
LENGTH_STEP = 1.2
# A difference in length counts as much as this many codes, at most.
LENGTH_WEIGHT = 16


def text_digest(text: bytes | None) -> str:
    """Digest of one UTF-8 text in hexadecimal digits: two for the length, then the codes."""
    data = np.frombuffer(text or b"", np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(data) - 2), CHUNK):
        part = data[start : start + CHUNK + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA77)
        counts += np.bincount(mixed >> np.uint32(32 - int(math.log2(BUCKETS))), minlength=BUCKETS)
    edges = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, BUCKETS * 3 // 4]]
    codes = (counts[:, None] > edges).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = (codes << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8)
    length = min(255, round(math.log(len(data) + 1, LENGTH_STEP)))
    return bytes([length, *packed]).hex()


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    codes = data[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3
    return data[:, 0].astype(np.int64), codes.reshape(len(digests), -1).astype(np.int8)


def digest(text: Column) -> Column:
    """The digest of a text column.  Null counts as empty; equal texts have equal digests."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_digest)

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _by_chance(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    """Expected difference of two digests if the codes of each were shuffled.

    Short texts leave most buckets empty, so their codes differ less by chance.
    """
    shares = [np.stack([(digests == code).mean(axis=1) for code in range(4)], axis=1) for digests in (codes, other_codes)]
    apart = np.abs(np.subtract.outer(np.arange(4), np.arange(4)))
    return BUCKETS * (shares[0] @ apart * shares[1]).sum(axis=1)


def likeness(first: Column, second: Column) -> Column:
    """How alike two digests are: 1 if they are equal, 0 if they differ as chance has it or more.

    Null if one of them is null.
    """

    @F.pandas_udf("double")
    def compare(first: pd.Series, second: pd.Series) -> pd.Series:
        result = pd.Series(np.nan, index=first.index, dtype="float64")
        given = first.notna() & second.notna()
        if given.any():
            (length, codes), (other_length, other_codes) = _codes(first[given]), _codes(second[given])
            apart = np.abs(codes - other_codes).sum(axis=1) + np.minimum(np.abs(length - other_length), LENGTH_WEIGHT)
            result[given] = np.where(apart == 0, 1.0, np.maximum(0.0, 1 - apart / np.maximum(_by_chance(codes, other_codes), 1)))
        return result

    return compare(first, second)

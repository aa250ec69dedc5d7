"""Find and remove documents that hold passages of benchmark items.

The corpus is indexed shard by shard: a suffix array over the words of some
thousand documents.  Every suffix of every benchmark item is looked up in each
by binary search.  A passage counts if it has ``window`` consecutive words of
an item, or all words of a shorter item.  Runs of found windows join to the
longest verbatim matches, which are returned with their places.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.suffix_array import END, SuffixArray, word_numbers

# Words are runs of digits, letters a to z and all characters beyond ASCII.
SEPARATED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
SHARD_WORDS = 500_000
# Benchmark text that one pass over the corpus looks for; more text takes more passes.
PASS_CHARS = 16_000_000
RESULT = "n_words long, spans array<struct<start: long, stop: long>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(SEPARATED).split()


class Phrases:
    """The distinct windows of benchmark items, by length, and the items that hold each."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.depth = window
        owners: dict[tuple, set] = {}
        for item, text in items:
            numbers = word_numbers(words_of(text)).tolist()
            length = min(window, len(numbers))
            for i in range(len(numbers) - length + 1 if length else 0):
                owners.setdefault(tuple(numbers[i : i + length]), set()).add(item)
        self.by_length = {}
        for length in sorted({len(phrase) for phrase in owners}):
            phrases = [phrase for phrase in owners if len(phrase) == length]
            self.by_length[length] = np.array(phrases, np.int64), [owners[phrase] for phrase in phrases]

    def search(self, texts: list[list[bytes]]) -> list[tuple[int, list, list]]:
        """For each document its number of words, matched spans and matched items."""
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(counts + 1) - counts - 1
        words = np.full(int((counts + 1).sum()), END)
        words[np.delete(np.arange(len(words)), starts + counts)] = word_numbers([w for text in texts for w in text])
        index = SuffixArray(words, self.depth)
        edges = np.zeros(len(words) + 1, np.int64)
        items: list[set] = [set() for _ in texts]
        for length, (phrases, owners) in self.by_length.items():
            phrase, place = index.find(phrases)
            np.add.at(edges, place, 1)
            np.add.at(edges, place + length, -1)
            document = np.searchsorted(starts, place, "right") - 1
            for pair in np.unique(document * len(owners) + phrase).tolist():
                items[pair // len(owners)] |= owners[pair % len(owners)]
        covered = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
        first, stop = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
        spans: list[list] = [[] for _ in texts]
        for d, a, b in zip((np.searchsorted(starts, first, "right") - 1).tolist(), first.tolist(), stop.tolist()):
            spans[d].append({"start": a - int(starts[d]), "stop": b - int(starts[d])})
        return [(n, s, sorted(i - {None})) for n, s, i in zip(counts.tolist(), spans, items)]


def _matcher(items: list[tuple[str, bytes]], window: int):
    @F.pandas_udf(RESULT)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = Phrases(items, window)
        for texts in batches:
            found, shard, size = [], [], 0
            for text in texts:
                shard.append(words_of(text))
                size += len(shard[-1])
                if size >= SHARD_WORDS:
                    found += phrases.search(shard)
                    shard, size = [], 0
            if shard:
                found += phrases.search(shard)
            yield pd.DataFrame(found, columns=["n_words", "spans", "items"])

    return match


def benchmark_matches(
    benchmark: DataFrame, text: Column, window: int = 10, item_col: str = "item_id", item_text_col: str = "text"
) -> Column:
    """What a text shares with the benchmark: ``n_words``, ``spans`` and ``items``.

    ``spans`` are the verbatim matches as word positions, overlapping ones
    joined; ``items`` the ids of the items found, sorted as strings.  A null
    text, and one without words, matches nothing; neither do such items.  An
    item with a null id is searched for but not named.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    found = []
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).collect()
        found.append(_matcher([(row["id"], bytes(row["text"] or b"")) for row in part], window)(text.cast("binary")))
    if passes == 1:
        return found[0]
    joined = F.aggregate(
        F.array_sort(F.flatten(F.array(*(x["spans"] for x in found)))),
        F.array().cast("array<struct<start: bigint, stop: bigint>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["stop"] >= span["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["stop"], span["stop"]).alias("stop"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    items_found = F.array_sort(F.array_distinct(F.flatten(F.array(*(x["items"] for x in found)))))
    return F.struct(found[0]["n_words"].alias("n_words"), joined.alias("spans"), items_found.alias("items"))


def words_hit(match: Column) -> Column:
    """Number of words inside the matched spans."""
    return F.aggregate(match["spans"], F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The documents that share no window of words with any benchmark item, all columns unchanged."""
    return docs.where(F.size(benchmark_matches(benchmark, docs[text_col], window)["spans"]) == 0)

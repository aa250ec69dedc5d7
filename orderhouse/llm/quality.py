"""Quality of documents, learned from labelled ones by a model that can be read.

The model is a sum: every feature of a text has a table with a value for each
range of the feature, and some pairs of features have a table with a value for
each pair of ranges.  The tables are learned by boosting: feature after feature,
over and over, a shallow tree on this feature alone takes a small step towards
the labels, and the steps add up in the feature's table.  Then the pairs that
explain most of what is left are learned in the same way.  A text's score is the
sum of the values that its features look up.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "length",
    "word_length",
    "letters",
    "capitals",
    "digits",
    "marks",
    "symbols",
    "lines",
    "wordless",
    "distinct_words",
    "top_word",
    "repeated_neighbours",
    "distinct_lines",
)
# Labelled documents that a model is fitted to, at most.
TRAINING_DOCUMENTS = 12_000
# Ranges that a feature is cut into for its own table, and for tables of pairs.
RANGES = 32
PAIR_RANGES = 8
PAIRS = 6

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[ord("A") : ord("Z") + 1] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[ord("0") : ord("9") + 1] = True
_MARKS = np.zeros(256, bool)
_MARKS[[ord(mark) for mark in ".,;:!?'\"()-"]] = True
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
_SYMBOLS = ~(_LETTERS | _DIGITS | _MARKS | _SPACES)


def text_features(text: str | None) -> list[float]:
    """The ``FEATURES`` of a whole text; null counts as empty."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    found = np.bincount(data, minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    ink = max(1, len(data) - int(found[_SPACES].sum()))
    letters = int(found[_LETTERS].sum())
    counts = Counter(words)
    return [
        math.log1p(len(data)),
        ink / max(1, len(words)),
        letters / ink,
        int(found[_CAPITALS].sum()) / max(1, letters),
        int(found[_DIGITS].sum()) / ink,
        int(found[_MARKS].sum()) / ink,
        int(found[_SYMBOLS].sum()) / ink,
        len(lines) / max(1, len(words)),
        sum(n for word, n in counts.items() if not any(map(str.isalnum, word))) / max(1, len(words)),
        len(counts) / max(1, len(words)),
        max(counts.values(), default=0) / max(1, len(words)),
        sum(map(str.__eq__, words, words[1:])) / max(1, len(words)),
        len(set(lines)) / max(1, len(lines)),
    ]


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and the place of the best cut through a row of ranges; place 0 means none."""
    slopes, weights = np.cumsum(slope), np.cumsum(weight)
    left, right = slopes[:-1] ** 2 / (weights[:-1] + 1), (slopes[-1] - slopes[:-1]) ** 2 / (weights[-1] - weights[:-1] + 1)
    gains = left + right - slopes[-1] ** 2 / (weights[-1] + 1)
    if not len(gains) or gains.max() <= 1e-9:
        return 0.0, 0
    return float(gains.max()), int(gains.argmax()) + 1


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of depth two over a feature's ranges, as the value that it gives each range."""
    _, middle = _best_cut(slope, weight)
    borders = {0, middle, len(slope)}
    for start, end in ((0, middle), (middle, len(slope))):
        borders.add(start + _best_cut(slope[start:end], weight[start:end])[1] if end > start else start)
    borders = sorted(borders)
    value = np.zeros(len(slope))
    for start, end in zip(borders, borders[1:]):
        value[start:end] = slope[start:end].sum() / (weight[start:end].sum() + 1)
    return value


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts one feature of a pair and then the other on either side; its gain and its values."""
    best, value = 0.0, np.zeros(slope.shape)
    for turned in (False, True):
        s, w = (slope.T, weight.T) if turned else (slope, weight)
        for cut in range(1, len(s)):
            sides = [(slice(0, cut), *_best_cut(s[:cut].sum(0), w[:cut].sum(0))), (slice(cut, None), *_best_cut(s[cut:].sum(0), w[cut:].sum(0)))]
            gain = sum(side[1] for side in sides)
            if gain > best:
                best, value = gain, np.zeros(slope.shape)
                view = value.T if turned else value
                for rows, _, middle in sides:
                    for columns in (slice(0, middle), slice(middle, None)):
                        view[rows, columns] = s[rows, columns].sum() / (w[rows, columns].sum() + 1)
    return best, value


@dataclass
class QualityModel:
    """``edges`` cut each feature into ranges; ``tables`` and ``pairs`` hold what a range or a pair of ranges adds."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.1) -> "QualityModel":
        """Fit to the features and labels of some texts; without any, every text scores one half."""
        features = features.reshape(-1, len(FEATURES))

        def cut(ranges: int) -> list[np.ndarray]:
            if not len(features):
                return [np.zeros(0)] * len(FEATURES)
            return [np.unique(np.quantile(f, np.arange(1, ranges) / ranges, method="higher")) for f in features.T]

        edges, pair_edges = cut(RANGES), cut(PAIR_RANGES)
        share = (good.sum() + 0.5) / (len(good) + 1)
        model = cls(math.log(share / (1 - share)), edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, {})
        if len(good):
            model._boost(features, good, rounds, rate)
        return model

    def _boost(self, features: np.ndarray, good: np.ndarray, rounds: int, rate: float) -> None:
        odds = np.full(len(good), self.base)

        def step(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-odds))
            return np.bincount(place, good - p, size), np.bincount(place, p * (1 - p), size)

        places = _places(features, self.edges)
        for _ in range(rounds):
            for place, table in zip(places, self.tables):
                change = rate * _tree(*step(place, len(table)))
                table += change
                odds += change[place]
        coarse = _places(features, self.pair_edges)
        shapes = {(a, b): (len(self.pair_edges[a]) + 1, len(self.pair_edges[b]) + 1) for a, b in combinations(range(len(FEATURES)), 2)}
        joint = {pair: coarse[pair[0]] * shape[1] + coarse[pair[1]] for pair, shape in shapes.items()}
        grid = lambda pair: [part.reshape(shapes[pair]) for part in step(joint[pair], math.prod(shapes[pair]))]
        gains = {pair: _pair_tree(*grid(pair))[0] for pair in shapes}
        chosen = sorted(shapes, key=lambda pair: (-gains[pair], pair))[:PAIRS]
        self.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen if gains[pair] > 0}
        for _ in range(rounds // 5):
            for pair, table in self.pairs.items():
                change = rate * _pair_tree(*grid(pair))[1]
                table += change
                odds += change.ravel()[joint[pair]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that texts are good, from their features."""
        odds = np.full(len(features), self.base)
        for place, table in zip(_places(features, self.edges), self.tables):
            odds += table[place]
        coarse = _places(features, self.pair_edges)
        for (a, b), table in self.pairs.items():
            odds += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-odds))


def _places(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(edge, column, side="right") for edge, column in zip(edges, features.T)]


def features(text: Column) -> Column:
    """The ``FEATURES`` of a text column as an array."""

    @F.pandas_udf("array<double>")
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(text_features)

    return measure(F.coalesce(text, F.lit("")))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit a model to the labelled documents, or to ``max_documents`` of them chosen by a hash of their id.

    Rows with a null id or label are left out; an id that comes more than once
    counts as often.  Spark measures the texts; only the features of the bounded
    sample reach the driver, a few numbers a document.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("labelled"), (F.col(label_col) > 0).alias("good"))
        .orderBy(F.xxhash64("labelled"), "labelled", "good")
        .limit(max_documents)
    )
    sample = docs.join(chosen, docs[id_col] == chosen["labelled"]).select(features(docs[text_col]).alias("features"), chosen["good"])
    # Sorted, so that sums in floating point come out alike in every run.
    rows = sorted(sample.collect())
    return QualityModel.fit(np.array([row["features"] for row in rows], float), np.array([row["good"] for row in rows], bool))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            measured = np.array([text_features(text) for text in part], float).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(measured))

    return score(F.coalesce(text, F.lit("")))


def drop_poor(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score ``threshold`` or more, all columns unchanged."""
    return docs.where(quality(docs[text_col], model) >= threshold)

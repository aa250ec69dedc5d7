"""Toxicity of documents, learned from document labels alone.

A label says that a document is toxic, not which sentence makes it so.  Each
sentence gets a score from its words, and a document is toxic unless all of
its sentences are harmless (noisy-or), so the document's label trains the
sentence scores, and these point to the offending sentences.
"""

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = 4
# Labelled documents that a model is fitted to, at most.
TRAINING_DOCUMENTS = 12_000
# Of the terms in at least MIN_DOCUMENTS of them, the TERMS that tell the labels apart best get a weight.
MIN_DOCUMENTS = 4
TERMS = 4_000
SENTENCES = "array<struct<sentence: string, score: double>>"


def sentences(text: str | None) -> list[str]:
    """A text's sentences in lower case; at least one, if need be an empty one."""
    return [part for part in SENTENCE_END.split((text or "").lower()) if part and not part.isspace()] or [""]


def terms(sentence: str) -> set[str]:
    """A sentence's words and, for inflected forms, the beginnings of its longer words."""
    words = set(WORD.findall(sentence))
    return words | {word[:STEM_LETTERS] + "-" for word in words if len(word) > STEM_LETTERS}


def _telling_terms(texts: list[str | None], toxic: np.ndarray) -> list[str]:
    """The terms whose share of documents differs most between the labels, in standard errors."""
    counts = [Counter(), Counter()]
    for text, label in zip(texts, toxic.tolist()):
        counts[label].update(terms((text or "").lower()))
    sizes = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())])
    names = sorted(t for t in counts[0] | counts[1] if counts[0][t] + counts[1][t] >= MIN_DOCUMENTS)
    found = np.array([[counts[0][t], counts[1][t]] for t in names], float).reshape(-1, 2)
    share = found.sum(axis=1) / sizes.sum()
    error = np.sqrt(share * (1 - share) * (1 / sizes).sum()) + 1e-9
    apart = np.abs(found[:, 1] / sizes[1] - found[:, 0] / sizes[0]) / error
    return [names[i] for i in np.argsort(-apart, kind="stable")[:TERMS] if apart[i] > 5]


class SentenceModel:
    """Log-odds that a sentence is harmful: a base value and a weight for each known term in it."""

    def __init__(self, base: float, weights: dict[str, float]):
        self.base = base
        self.weights = weights

    @classmethod
    def fit(
        cls, texts: list[str | None], toxic: np.ndarray, steps: int = 300, rate: float = 0.2, decay: float = 1e-5
    ) -> "SentenceModel":
        """Fit to document labels: gradient descent (Adam) on the likelihood of the noisy-or."""
        names = _telling_terms(texts, toxic)
        number = {term: i for i, term in enumerate(names)}
        # Only the numbers of known terms are kept, never the words of all sentences at once.
        row, column, sizes, total = array("q"), array("q"), [], 0
        for text in texts:
            parts = sentences(text)
            for i, sentence in enumerate(parts, total):
                found = sorted(number[term] for term in terms(sentence) & number.keys())
                row.extend([i] * len(found))
                column.extend(found)
            sizes.append(len(parts))
            total += len(parts)
        row, column, sizes = (np.array(x, np.int64) for x in (row, column, sizes))
        starts = np.cumsum(sizes) - sizes
        weights = np.zeros(len(names) + 1)
        # The last weight is the base value; at first an average document has the average label.
        weights[-1] = math.log(max(toxic.mean(), 1e-3) / sizes.mean())
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            odds = weights[-1] + np.bincount(row, weights[column], total)
            log_harmless = -np.logaddexp(0, odds)
            log_clean = np.add.reduceat(log_harmless, starts)
            clean = np.exp(np.minimum(log_clean, -1e-9))
            pull = np.where(toxic, -clean / (1 - clean), 1.0)
            slope = -np.expm1(log_harmless) * np.repeat(pull, sizes) / len(texts)
            gradient = np.append(np.bincount(column, slope[row], len(names)) + decay * weights[:-1], slope.sum())
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(float(weights[-1]), dict(zip(names, weights[:-1].tolist())))

    def _odds(self, sentence: str) -> float:
        return self.base + sum(self.weights[term] for term in terms(sentence) & self.weights.keys())

    def sentence_score(self, sentence: str) -> float:
        return 1 / (1 + math.exp(-min(max(self._odds(sentence), -500), 500)))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return -math.expm1(sum(math.log1p(-min(self.sentence_score(s), 1 - 1e-12)) for s in sentences(text)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = TRAINING_DOCUMENTS,
) -> SentenceModel:
    """Fit a model to the labelled documents, or to ``max_documents`` of them chosen by a hash of their id.

    Rows with a null id or label are left out.  The sample is bounded, so one
    task fits the model and only its weights reach the driver.  Without any
    labelled document every text scores the same.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("labelled"), (F.col(label_col) > 0).alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled", "toxic")
        .limit(max_documents)
    )
    sample = docs.join(chosen, docs[id_col] == chosen["labelled"]).select(chosen["labelled"], docs[text_col].alias("text"), chosen["toxic"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).sort_values(["labelled", "toxic"], kind="stable")
        if len(rows):
            model = SentenceModel.fit(rows["text"].tolist(), rows["toxic"].to_numpy(bool))
            yield pd.DataFrame({"term": [None, *model.weights], "weight": [model.base, *model.weights.values()]})

    found = {row["term"]: row["weight"] for row in sample.repartition(1).mapInPandas(fit, "term string, weight double").collect()}
    return SentenceModel(found.pop(None, 0.0), found)


def toxicity(text: Column, model: SentenceModel) -> Column:
    """Probability that a text is toxic; null and empty texts count as one empty sentence."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(text)


def offending_sentences(text: Column, model: SentenceModel, threshold: float = 0.5) -> Column:
    """The sentences (lower-cased) with a score of ``threshold`` or more, in the text's order."""

    @F.pandas_udf(SENTENCES)
    def find(texts: pd.Series) -> pd.Series:
        scored = ([(s.strip(), model.sentence_score(s)) for s in sentences(text)] for text in texts)
        return pd.Series([[{"sentence": s, "score": p} for s, p in parts if p >= threshold] for parts in scored])

    return find(text)


def drop_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, all columns unchanged."""
    return docs.where(toxicity(docs[text_col], model) < threshold)

"""Small document tables for the tests; all texts are made up."""

import random

DOCUMENTS = "doc_id long, text string, source string, fp long, block string, labelled int"


def documents(spark, texts, sources=None):
    """Documents with ids from 0 and extra columns named like ones that the operators use inside."""
    sources = sources or [None] * len(texts)
    rows = [(i, text, source, 7, "x", 1) for i, (text, source) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(count, words, seed=0, vocabulary=400):
    """``count`` random texts of ``words`` words each."""
    source = random.Random(seed)
    names = ["".join(source.choices("abcdefghijklmnopqrstuvwxyz", k=source.randint(2, 9))) for _ in range(vocabulary)]
    return [" ".join(source.choices(names, k=words)) for _ in range(count)]

import numpy as np

from orderhouse.llm.quality import FEATURES, QualityModel, drop_poor, fit_quality, quality, text_features
from tests.llm.rows import documents, prose


def labelled_texts(count, seed):
    """Prose, of which every third text is made poor: shouted, full of symbols or one word over and over."""
    texts = [text.capitalize() + "." for text in prose(count, 60, seed)]
    spoil = [lambda t: t.upper().replace(" ", "! "), lambda t: t.replace(" ", "$% "), lambda t: (t.split()[0] + " ") * 60]
    good = np.arange(count) % 3 > 0
    return [text if good[i] else spoil[i // 3 % 3](text) for i, text in enumerate(texts)], good


def measured(texts):
    return np.array([text_features(text) for text in texts], float)


def test_labels_of_unseen_documents_are_found():
    texts, good = labelled_texts(400, 1)
    model = QualityModel.fit(measured(texts), good)
    unseen, truth = labelled_texts(150, 2)
    assert ((model.score(measured(unseen)) >= 0.3) == truth).mean() > 0.97


def test_a_pair_of_features_is_learned():
    """Labels that depend on two features together, and on neither alone."""
    values = np.random.default_rng(5).random((3000, len(FEATURES)))
    good = (values[:, 2] > 0.5) ^ (values[:, 4] > 0.5)
    model = QualityModel.fit(values[:2000], good[:2000])
    assert (2, 4) in model.pairs
    assert ((model.score(values[2000:]) > 0.5) == good[2000:]).mean() > 0.9


def test_a_score_is_the_sum_of_the_tables():
    texts, good = labelled_texts(90, 3)
    model = QualityModel.fit(measured(texts), good)
    for text in [*texts[:5], "", None]:
        found = text_features(text)
        ranges = [sum(value >= edge for edge in edges) for value, edges in zip(found, model.edges)]
        coarse = [sum(value >= edge for edge in edges) for value, edges in zip(found, model.pair_edges)]
        odds = model.base + sum(table[r] for table, r in zip(model.tables, ranges))
        odds += sum(table[coarse[a], coarse[b]] for (a, b), table in model.pairs.items())
        assert np.isclose(model.score(measured([text]))[0], 1 / (1 + np.exp(-odds)))


def test_filter_and_odd_rows(spark):
    texts, good = labelled_texts(300, 4)
    known = [*enumerate(good.astype(int).tolist()), (5000, 1), (None, 1), (1, None), (2, 1)]
    labels = spark.createDataFrame(known, "doc_id long, quality int")
    model = fit_quality(documents(spark, texts), labels)
    odd = documents(spark, [texts[1], texts[0], "", None, "\n\n", "word " * 100_000, texts[1]])
    scores = {row["doc_id"]: row["s"] for row in odd.select("doc_id", quality(odd["text"], model).alias("s")).collect()}
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[5] < 0.3
    assert scores[2] == scores[3] and scores[0] == scores[6] and all(0 <= s <= 1 for s in scores.values())
    kept = drop_poor(odd, model)
    assert kept.columns == odd.columns and {0, 6} <= {row["doc_id"] for row in kept.collect()}
    assert drop_poor(odd.where("false"), model).count() == 0
    assert fit_quality(odd, labels.where("false")).score(measured(["any text"])) == 0.5

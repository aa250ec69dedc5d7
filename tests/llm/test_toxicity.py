import numpy as np

from orderhouse.llm.toxicity import SentenceModel, drop_toxic, fit_toxicity, offending_sentences, toxicity
from tests.llm.rows import documents, prose

# Made-up insults; every third document has a sentence with one or two of them.
INSULTS = ["nitwit", "oafish", "dolt", "oafling"]


def labelled_texts(count, seed):
    texts, labels = [], np.arange(count) % 3 == 0
    for i, text in enumerate(prose(count, 40, seed)):
        words = text.split()
        parts = [" ".join(words[j : j + 8]) for j in range(0, 40, 8)]
        if labels[i]:
            parts[i % 5] += f" {INSULTS[i % 4]} {INSULTS[i // 4 % 4]}"
        texts.append(". ".join(parts).capitalize() + ".")
    return texts, labels


def test_labels_of_unseen_documents_are_found():
    texts, labels = labelled_texts(600, 1)
    model = SentenceModel.fit(texts, labels)
    unseen, truth = labelled_texts(200, 2)
    found = np.array([model.score(text) for text in unseen]) >= 0.7
    assert (found == truth).mean() > 0.97


def test_sentences_filter_and_odd_rows(spark):
    texts, labels = labelled_texts(300, 3)
    docs = documents(spark, texts)
    known = spark.createDataFrame([*enumerate(labels.astype(int).tolist()), (5000, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, known)
    odd = documents(spark, ["You nitwit dolt! All is well here.", "All is well.", "", None, "?!", "word " * 30_000, "All is well."])
    scores = {row["doc_id"]: row["s"] for row in odd.select("doc_id", toxicity(odd["text"], model).alias("s")).collect()}
    assert scores[0] > 0.7 and max(scores[i] for i in range(1, 7)) < 0.5
    assert scores[2] == scores[3] == scores[4] and scores[1] == scores[6]
    kept = drop_toxic(odd, model)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 6]
    found = odd.where("doc_id = 0").select(offending_sentences(odd["text"], model).alias("s")).first()["s"]
    assert [s["sentence"] for s in found] == ["you nitwit dolt"]


def test_without_labels_all_texts_score_alike(spark):
    docs = documents(spark, ["one", "two"])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("one") == model.score("nitwit")
    assert drop_toxic(docs.where("false"), model).count() == 0

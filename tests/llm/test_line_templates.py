import random

import pytest

from orderhouse.llm import line_templates
from orderhouse.llm.line_templates import drop_recurring_lines
from tests.llm.rows import DOCUMENTS, documents, prose


def test_recurring_lines_and_templates_are_dropped(spark):
    lines = prose(60, 12)
    passage = prose(1, 60, seed=9)[0]
    names = [line.split()[0] for line in prose(20, 1, seed=4)]
    texts = [
        "\n".join(
            [
                lines[3 * i],
                f"posted by {names[i]} on 2024-01-{i + 10} in our big forum",
                "",
                lines[3 * i + 1] + "  ",
                *([passage] if i in (2, 7) else []),
                "too short",
            ]
        )
        for i in range(20)
    ]
    docs = documents(spark, [*texts, None, "", "\n"])
    cleaned = drop_recurring_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    rows = {row["doc_id"]: row for row in cleaned.collect()}
    for i in range(20):
        # "too short" has two words and comes in all twenty documents.
        assert rows[i]["text"] == "\n".join([lines[3 * i], "", lines[3 * i + 1] + "  "])
        assert (rows[i]["n_lines"], rows[i]["n_dropped"]) == (5 + (i in (2, 7)), 2 + (i in (2, 7)))
    assert [(rows[i]["text"], rows[i]["n_dropped"]) for i in (20, 21, 22)] == [(None, 0), ("", 0), ("\n", 0)]


def test_two_long_lines_with_a_changed_word_recur(spark):
    words = prose(1, 30)[0].split()
    changed = " ".join([*words[:20], "other", *words[21:]])
    rows = drop_recurring_lines(documents(spark, [" ".join(words), changed])).collect()
    assert [(row["text"], row["n_dropped"]) for row in rows] == [("", 1)] * 2


def test_lines_may_each_differ_from_the_template_elsewhere(spark):
    words = prose(1, 30)[0].split()
    texts = [" ".join([*words[: 5 + i], "other", *words[6 + i :]]) for i in range(6)]
    assert {row["text"] for row in drop_recurring_lines(documents(spark, texts)).collect()} == {""}


@pytest.mark.parametrize("leaf_lines", [2048, 12])
def test_leaves_have_several_templates(spark, monkeypatch, leaf_lines):
    monkeypatch.setattr(line_templates, "LEAF_LINES", leaf_lines)
    fields = prose(1, 12, seed=5, vocabulary=4000)[0].split()
    first, second = (f"in the {words}" for words in prose(2, 10, seed=6))
    unrelated = [f"in the {words}" for words in prose(20, 11, seed=7, vocabulary=4000)]
    texts = [*unrelated, *(f"{first} {field}" for field in fields[:6]), *(f"{second} {field}" for field in fields[6:])]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row["text"] for row in rows] == [*unrelated, *[""] * 12]


def recurring_by_comparison(texts, repeated_words=20):
    """One-line texts whose line is like those of enough texts, found by comparing all pairs."""

    def alike(a, b):
        same = sum(x == y and not any(c.isdigit() for c in x) for x, y in zip(a, b))
        return len(a) == len(b) and a[:2] == b[:2] and (a == b or same * 10 >= len(a) * 7)

    words = [text.split() for text in texts]
    return [len(a) * (sum(alike(a, b) for b in words) - 1) >= repeated_words for a in words]


@pytest.mark.parametrize("leaf_lines", [2048, 60, 20])
def test_lines_equal_a_comparison_of_all_pairs(spark, monkeypatch, leaf_lines):
    monkeypatch.setattr(line_templates, "LEAF_LINES", leaf_lines)
    source = random.Random(3)
    names = [line.split()[0] for line in prose(60, 1, seed=8, vocabulary=4000)]
    texts = []
    for n_words in (3, 4, 7, 12, 24):
        for _ in range(12):
            template = source.choices(names[:12], k=n_words)
            for _ in range(source.randint(1, 6)):
                changed = [source.choice([*names, "7"]) if source.random() < 0.15 else word for word in template]
                texts.append(" ".join(["report", "about", *changed]))
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    expected = recurring_by_comparison(texts)
    assert 20 < sum(expected) < len(texts) - 20
    assert [row["text"] == "" for row in rows] == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_undecided_lines_meet_decided_ones_in_crowded_leaves(spark, monkeypatch, seed):
    monkeypatch.setattr(line_templates, "LEAF_LINES", 20)
    source = random.Random(seed)
    # Few different words, so that many lines share some of them and few share enough.
    texts = [" ".join(["report", "about", *(source.choice(["north", "south", "east", "west"]) for _ in range(10))]) for _ in range(500)]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    expected = recurring_by_comparison(texts)
    assert 20 < sum(expected) < len(texts) - 20
    assert [row["text"] == "" for row in rows] == expected


@pytest.mark.parametrize("unrelated", [100, 2100])
def test_unrelated_lines_of_a_leaf_do_not_hide_a_template(spark, unrelated):
    others = [f"in the {words}" for words in prose(unrelated, 8, seed=7, vocabulary=300)]
    # Each variant has a word at its field that many unrelated lines have there too.
    common = [line.split()[-1] for line in others[:6]]
    texts = [*others, *(f"in the {prose(1, 7, seed=6)[0]} {word}" for word in common)]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row["text"] for row in rows] == [*others, *[""] * 6]


def test_short_lines_and_figures_stay(spark):
    text = "}\n  } else {\n12 40 17 33 9\n"
    assert {row["text"] for row in drop_recurring_lines(documents(spark, [text] * 2 + [f"{text}{i}" for i in range(40)])).collect()} == {
        text,
        *(f"{text}{i}" for i in range(40)),
    }


def test_repeated_rows_count_once(spark):
    text = prose(1, 50)[0]
    docs = documents(spark, [text, "other words"])
    twice = docs.unionByName(docs)
    assert {row["n_dropped"] for row in drop_recurring_lines(twice).collect()} == {0}
    nameless = spark.createDataFrame([(None, text + "\nmore", None, 1, "x", 1)], DOCUMENTS)
    found = {(row["doc_id"], row["text"]) for row in drop_recurring_lines(twice.unionByName(nameless)).collect()}
    assert found == {(0, ""), (1, "other words"), (None, "more")}


def test_empty_table(spark):
    assert drop_recurring_lines(documents(spark, ["a"]).where("false")).count() == 0

import random

import pytest

from orderhouse.llm.chat import escape, format_conversations, instruction_template, read_turns, unescape
from orderhouse.llm import chat

CONTROL = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>\n", "\n<</SYS>>", "<<ROLE>>", "<<SAYS>>", "<</ROLE>>"]


def made_up_text(source):
    """Text full of the template's control strings and backslashes."""
    return "".join(source.choice([*CONTROL, "\\", "<", "[", " ", "a", "\n", "<\\s>", "é"]) for _ in range(source.randint(0, 12)))


def test_turns_survive_the_template():
    source = random.Random(0)
    for _ in range(2000):
        text = made_up_text(source)
        assert unescape(escape(text)) == text
        assert not any(mark.strip() in escape(text) for mark in CONTROL)
        turns = [(source.choice(["user", "system", "assistant", "tool", "", "<<SAYS>>"]), made_up_text(source)) for _ in range(4)]
        assert read_turns(instruction_template(turns)) == turns


@pytest.mark.parametrize("block, context", [(3, 2), (64, 2), (64, None)])
def test_parts_make_up_the_whole_conversation(spark, monkeypatch, block, context):
    monkeypatch.setattr(chat, "BLOCK_TURNS", block)
    source = random.Random(1)
    turns = [(c, t, ["user", "assistant"][t % 2], made_up_text(source)) for c in (1, 2, None) for t in range(c or 11)]
    turns += [(3, t, "assistant" if t % 3 else "user", f"turn {t}") for t in range(150)]
    odd = [(4, None, None, None), (4, 0, "user", "hi"), (4, 0, "user", "hi"), (4, 1, "assistant", None)]
    table = spark.createDataFrame(turns + odd, "conv_id long, turn long, role string, text string").repartition(3)
    found = {}
    for row in format_conversations(table, context=context).collect():
        found.setdefault(row["conv_id"], []).append(row)
        assert not row["rewritten"]
    expected = {c: [t[2:] for t in turns if t[0] == c] for c in (1, 2, 3, None)}
    expected[4] = [("user", "hi"), ("user", "hi"), ("assistant", ""), ("", "")]
    assert found.keys() == expected.keys()
    for name, rows in found.items():
        rows.sort(key=lambda row: row["position"])
        assert "".join(row["formatted"] for row in rows) == instruction_template(expected[name])
        trained = [unescape(r["formatted"][r["loss_start"] : r["loss_stop"]]) for r in rows if r["loss_start"] is not None]
        assert trained == [text for role, text in expected[name] if role == "assistant"]


def test_rewriting_templates_are_marked(spark):
    def forgetful(turns):
        """Leaves out the thoughts of all turns but the last."""
        return "".join(f"{role}: {text if i == len(turns) - 1 else text.split('|')[-1]}\n" for i, (role, text) in enumerate(turns))

    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "hm|b"), (1, 2, "user", "c"), (1, 3, "assistant", "d")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = format_conversations(table, forgetful).orderBy("position").collect()
    assert [row["rewritten"] for row in found] == [False, False, True, False]
    assert format_conversations(table.where("false")).count() == 0


def test_templates_see_the_whole_conversation(spark):
    def instructed(turns):
        """Moves the first turn's text behind the newest."""
        return "".join(f"{text}\n" for _, text in turns[1:-1]) + f"{turns[-1][1]} ({turns[0][1]})\n" if turns else ""

    rows = [(1, t, "user" if t else "system", f"turn {t}" if t else "be kind") for t in range(70)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = format_conversations(table, instructed).orderBy("position").collect()
    assert [row["rewritten"] for row in found] == [False] + [True] * 69
    assert all("(be kind)" in row["formatted"] for row in found)

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderhouse.llm import token_archive
from orderhouse.llm.range_coder import decode, encode
from orderhouse.llm.token_archive import WordTokenizer, read_tokens, tokenizer_text, write_tokens
from tests.llm.rows import DOCUMENTS, documents, prose

ODD_TEXTS = ["", None, " ", "  two  spaces ", "a\n b\t c", "it 's he's", "é 漢字  x　 y", "<|endoftext|> !", "z" * 40_000]


@pytest.mark.parametrize("size", [0, 1, 255, 257, 9_000, 70_001])
def test_block_round_trip(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50_257).astype(np.uint32)
    assert (decode(encode(ids)) == ids).all()


def test_repetition_is_compressed_and_damage_is_found():
    ids = np.tile(np.arange(500, dtype=np.uint32), 100)
    block = encode(ids)
    assert len(block) < len(ids) // 2
    with pytest.raises(ValueError):
        decode(block[:-50] + bytes(50))


def test_texts_tokenized_together_equal_texts_tokenized_alone():
    rng, plain = random.Random(3), Tokenizer.from_str(tokenizer_text())
    parts = [*"aabceéàŁ.,'0_-<|>\t\n\x00\x1c\x85\xa0ªµ×я漢\u0301🙂", *[" "] * 8, "'s", "'ll", "  ", "<|endoftext|>"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(5_000))]
    found = WordTokenizer(tokenizer_text()).encode(pa.array(texts))
    stops = np.cumsum(found.sizes)
    for text, first, stop in zip(texts, stops - found.sizes, stops, strict=True):
        assert found.ids[first:stop].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_each_distinct_word_is_tokenized_once(monkeypatch):
    tokenizer, seen = WordTokenizer(tokenizer_text()), []
    letters, others = tokenizer._encode_letters, tokenizer._encode
    monkeypatch.setattr(tokenizer, "_encode_letters", lambda words: seen.extend(words) or letters(words))
    monkeypatch.setattr(tokenizer, "_encode", lambda texts: seen.extend(texts) or others(texts))
    tokenizer.encode(pa.array(["so one, two one. two", "so two, one"]))
    # The word that begins a text has no space before it, so it counts anew.
    assert sorted(seen) == ["", ",", ".", "one", "so", "so", "two"]


def test_words_of_earlier_texts_are_not_tokenized_again(monkeypatch):
    tokenizer, seen = WordTokenizer(tokenizer_text()), []
    letters = tokenizer._encode_letters
    monkeypatch.setattr(tokenizer, "_encode_letters", lambda words: seen.extend(words) or letters(words))
    for text in ["a red house", "a red old house", "a house"]:
        tokenizer.encode(pa.array([text]))
    assert sorted(seen) == ["a", "house", "old", "red"]


@pytest.mark.parametrize("room", [0, 400, 2_000, 1 << 20])
def test_known_words_take_bounded_memory_and_change_no_ids(monkeypatch, room):
    monkeypatch.setattr(token_archive, "KNOWN_BYTES", room)
    tokenizer, plain = WordTokenizer(tokenizer_text()), Tokenizer.from_str(tokenizer_text())
    for text in [*prose(12, 40), *(text or "" for text in ODD_TEXTS), *prose(12, 40)]:
        assert tokenizer.encode(pa.array([text])).ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert tokenizer._known.nbytes + tokenizer._known_pieces.nbytes <= room


def test_texts_are_tokenized_in_chunks_of_bounded_size(monkeypatch):
    tokenizer, sizes = WordTokenizer(tokenizer_text()), []
    whole = tokenizer.encode
    monkeypatch.setattr(tokenizer, "encode", lambda texts: sizes.append([len(x.as_py()) for x in texts]) or whole(texts))
    monkeypatch.setattr(token_archive, "CHUNK_BYTES", 100)
    texts = ["one two " * 5] * 5 + ["long " * 50, "", "end"]
    batch = pa.record_batch({"id": list(range(8)), "text": texts})
    found = {name: ids.tolist() for name, ids in token_archive._tokenized(iter([batch]), tokenizer)}
    plain = Tokenizer.from_str(tokenizer_text())
    assert found == {i: plain.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)}
    assert sizes == [[40, 40], [40, 40], [40], [250], [0, 3]]


def test_archive_equals_plain_tokenization(spark, scratch, monkeypatch):
    texts = ODD_TEXTS + prose(60, 50)
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 9")).unionByName(spark.createDataFrame([(None, "no id", None, 1, "x", 1)], DOCUMENTS))
    write_tokens(docs.repartition(4), os.path.join(scratch, "archive"), tokenizer_text())
    found = sorted(read_tokens(spark, os.path.join(scratch, "archive")).collect(), key=lambda row: row["start"])
    plain = Tokenizer.from_str(tokenizer_text())
    place = 0
    for row, (name, text) in zip(found, [(None, "no id"), *((i, t) for i, t in enumerate(texts) for _ in range(1 + (i == 9)))], strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [token_archive.END_ID]
        assert (row["doc_id"], row["start"]) == (name, place)
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        place += len(ids)


def test_empty_table(spark, scratch):
    write_tokens(documents(spark, ["a"]).where("false"), os.path.join(scratch, "archive"), tokenizer_text())
    assert read_tokens(spark, os.path.join(scratch, "archive")).count() == 0

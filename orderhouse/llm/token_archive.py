"""Documents as token ids in a compact binary table, in the order of their ids.

``write_tokens`` tokenizes the documents and writes blocks of about
``BLOCK_IDS`` ids, each compressed on its own by ``range_coder``.  A block's
row also has the ids and lengths of its documents, so any block can be read
without the others.  ``read_tokens`` gives the documents back with the place
of each in the whole sequence of ids.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from orderhouse.llm.common import running_total
from orderhouse.llm.range_coder import decode, encode

BLOCK_IDS = 1 << 21
END_ID = 0
# Bytes of text tokenized at a time, which bounds a task's memory.
CHUNK_BYTES = 1 << 23
# Words joined for one call of the tokenizer, and calls made at once.
JOINED_WORDS, CALLS = 100, 128
# Memory for words that a task has tokenized, with their ids; the next texts have most of them again.
KNOWN_BYTES = 1 << 24
# Pieces copied at a time, few enough for the processor's cache.
COPIED_PIECES = 1 << 14
# Letters that every version of Unicode knows, and what is behind them up to the end if it begins with another ASCII character.
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}"
WORD_AND_REST = rf"(?s)^(?P<word>[{LETTERS}]+)(?P<rest>(?:[\x00-@\[-`{{-\x7F].*)?)$"
WHITE_SPACE_FIRST = r"^(?:[\s\x0B\x1C-\x1F\x{85}\p{Z}]|$)"


def tokenizer_text(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer's definition; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(256 + hidden.index(byte) if byte in hidden else byte) for byte in range(256)}


def _strings(texts: pa.StringArray) -> list[str]:
    """The same as ``to_pylist``, without its object for every text in between."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class _Pieces:
    """Token ids of many pieces of text, one behind the other."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes

    @property
    def nbytes(self) -> int:
        return self.ids.nbytes + self.sizes.nbytes

    def __add__(self, other: "_Pieces") -> "_Pieces":
        return _Pieces(np.concatenate([self.ids, other.ids]), np.concatenate([self.sizes, other.sizes]))

    def take(self, numbers: np.ndarray) -> "_Pieces":
        """The pieces with these numbers, in this order."""
        starts, sizes = np.cumsum(self.sizes) - self.sizes, self.sizes[numbers]
        ids, filled = np.empty(sizes.sum(), np.uint32), 0
        for first in range(0, len(numbers), COPIED_PIECES):
            part = sizes[first : first + COPIED_PIECES]
            places = np.repeat(starts[numbers[first : first + COPIED_PIECES]] - (np.cumsum(part) - part), part)
            places += np.arange(len(places))
            np.take(self.ids, places, out=ids[filled : filled + len(places)], mode="clip")
            filled += len(places)
        return _Pieces(ids, sizes)

    def merged(self, starts: np.ndarray) -> "_Pieces":
        """Longer pieces, each from one of ``starts`` to the next."""
        return _Pieces(self.ids, np.add.reduceat(self.sizes, starts) if len(starts) else self.sizes[:0])


class WordTokenizer:
    """A byte-level BPE tokenizer that tokenizes each distinct word of many texts once.

    Such a tokenizer never joins a space to what stands before it, nor letters
    to what is behind them.  So a text can be cut in front of each space that a
    word follows, and a word behind its letters.  Words of letters alone need
    not be searched for places to cut; they go to the BPE model many at a time.
    Words of earlier texts stay known, as far as ``KNOWN_BYTES`` allows.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        added = self._tokenizer.get_added_tokens_decoder().values()
        # An added token with letters at its start could begin inside of a word.
        self._cuts_words = self._tokenizer.normalizer is None and not any(token.content[:1].isalpha() for token in added)
        self._model = Tokenizer(self._tokenizer.model)
        self._letters = _byte_letters()
        names = self._model.get_vocab()
        self._after_space = np.zeros(max(names.values(), default=0) + 1, bool)
        self._after_space[[number for name, number in names.items() if name.startswith(self._letters[32])]] = True
        self._keep(pa.array([], pa.string()), _Pieces(np.zeros(0, np.uint32), np.zeros(0, np.int64)))

    def _keep(self, words: pa.StringArray, pieces: _Pieces) -> bool:
        """Know these words from now on, unless they take too much memory."""
        fits = words.nbytes + pieces.nbytes <= KNOWN_BYTES
        if fits:
            self._known, self._known_pieces = words, pieces
        return fits

    def _encode(self, texts: list[str]) -> _Pieces:
        found = [np.zeros(0, np.uint32)]
        for first in range(0, len(texts), JOINED_WORDS * CALLS):
            batch = self._tokenizer.encode_batch_fast(texts[first : first + JOINED_WORDS * CALLS], add_special_tokens=False)
            found += [np.array(each.ids, np.uint32) for each in batch]
        return _Pieces(np.concatenate(found), np.array([len(ids) for ids in found[1:]], np.int64))

    def _encode_letters(self, words: list[str]) -> _Pieces:
        """Words of letters alone, each behind a space."""
        found = [np.zeros(0, np.uint32)]
        for first in range(0, len(words), JOINED_WORDS * CALLS):
            part = words[first : first + JOINED_WORDS * CALLS]
            calls = (" " + " ".join(part[i : i + JOINED_WORDS]) for i in range(0, len(part), JOINED_WORDS))
            spelt = [call.encode().decode("latin-1").translate(self._letters) for call in calls]
            found += [np.array(each.ids, np.uint32) for each in self._model.encode_batch_fast(spelt, add_special_tokens=False)]
        ids = np.concatenate(found)
        starts = np.flatnonzero(self._after_space[ids])
        if len(starts) != len(words):  # a vocabulary with tokens that go on behind a space
            return self._encode([" " + word for word in words])
        return _Pieces(ids, np.diff(starts, append=len(ids)))

    def _encode_words(self, words: pa.StringArray) -> _Pieces:
        """Distinct words, each behind a space; only those not known yet are tokenized."""
        found = pc.index_in(words, value_set=self._known)
        is_new = np.asarray(found.is_null())
        new = words.filter(pa.array(is_new))
        pieces = self._known_pieces + self._encode_new_words(new)
        place = np.asarray(found.fill_null(0)).astype(np.int64)
        place[is_new] = len(self._known) + np.arange(len(new))
        wanted = pieces.take(place)
        # Without room for all, the latest words replace the earlier ones.
        self._keep(pa.concat_arrays([self._known, new]), pieces) or self._keep(words, wanted)
        return wanted

    def _encode_new_words(self, words: pa.StringArray) -> _Pieces:
        cut = pc.extract_regex(words, WORD_AND_REST)
        whole = np.asarray(cut.is_null()) if self._cuts_words else np.ones(len(words), bool)
        letters, rests = (cut.filter(pa.array(~whole)).field(name).dictionary_encode() for name in ("word", "rest"))
        pieces = self._encode_letters(_strings(letters.dictionary)) + self._encode(_strings(rests.dictionary))
        others = self._encode([" " + word for word in _strings(words.filter(pa.array(whole)))])
        numbers = np.stack([np.asarray(letters.indices), len(letters.dictionary) + np.asarray(rests.indices)], axis=1)
        cut_words = pieces.take(numbers.reshape(-1)).merged(np.arange(0, numbers.size, 2))
        place = np.empty(len(words), np.int64)
        place[np.concatenate([np.flatnonzero(~whole), np.flatnonzero(whole)])] = np.arange(len(words))
        return (cut_words + others).take(place)

    def encode(self, texts: pa.StringArray) -> _Pieces:
        """The ids of each text; none may be null."""
        split = pc.split_pattern(texts, " ")
        firsts = np.asarray(split.offsets)[:-1] - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        del split  # a second copy of the texts
        codes = np.asarray(words.indices)
        # A space with white space or nothing behind it belongs to what stands before it.
        opens = ~np.asarray(pc.match_substring_regex(words.dictionary, WHITE_SPACE_FIRST))[codes]
        opens[firsts] = True
        starts = np.flatnonzero(opens)
        stops = np.append(starts[1:], len(codes))
        is_first = np.zeros(len(codes), bool)
        is_first[firsts] = True
        odd = np.flatnonzero(is_first[starts] | (stops - starts > 1))
        spelt: dict[str, int] = {}
        numbers = codes[starts]
        for group in odd.tolist():
            first = starts[group]
            text = " ".join(words.dictionary.take(pa.array(codes[first : stops[group]])).to_pylist())
            numbers[group] = len(words.dictionary) + spelt.setdefault(text if is_first[first] else " " + text, len(spelt))
        pieces = self._encode_words(words.dictionary) + self._encode(list(spelt))
        return pieces.take(numbers).merged(np.searchsorted(starts, firsts))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    # A task has one core; without this setting the library starts a thread for every core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)


def _tokenized(batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer) -> Iterator[tuple[object, np.ndarray]]:
    """The id and token ids of every row (``id``, ``text``), tokenized in chunks of bounded size."""
    for batch in batches:
        names, texts = batch.column("id"), batch.column("text")
        ends = np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64)
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            pieces = tokenizer.encode(texts.slice(first, stop - first))
            stops = np.cumsum(pieces.sizes)
            for name, a, b in zip(names.slice(first, stop - first).to_pylist(), stops - pieces.sizes, stops):
                yield name, pieces.ids[a:b]
            first = stop


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, to a new folder.

    ``tokenizer`` is the definition of a byte-level BPE tokenizer.  Documents
    follow each other by id, null first; repeated ids by text.  A null text
    counts as empty and gives ``end_id`` alone.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        names, found, size = [], [], 0

        def packed() -> pa.RecordBatch:
            lengths = [len(x) for x in found]
            row = {"shard": shard, "block": block, "n_ids": size, "ids": names, "lengths": lengths, "payload": encode(np.concatenate(found))}
            return pa.RecordBatch.from_pylist([row], row_schema)

        for name, ids in _tokenized(batches, _tokenizer(tokenizer)):
            names.append(name)
            found.append(np.append(ids, np.uint32(end_id)))
            size += len(found[-1])
            if size >= BLOCK_IDS:
                yield packed()
                block, names, found, size = block + 1, [], [], 0
        if found:
            yield packed()

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"shard int, block int, n_ids long, ids array<{kind}>, lengths array<long>, payload binary"
    row_schema = to_arrow_schema(StructType.fromDDL(schema))
    # The range boundaries are sampled on the driver, so the texts stay out of them.
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(code, schema).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of ``write_tokens``: id, ``start`` and ``tokens`` (little-endian unsigned 32-bit ids).

    ``start`` is the number of ids before the document.  A damaged block
    raises an error.
    """
    blocks = spark.read.parquet(path)
    placed = running_total(blocks.select("shard", "block", "n_ids"), [], "shard", ["block"], "n_ids", "first")
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, names, lengths, payload in zip(batch["first"], batch["ids"], batch["lengths"], batch["payload"]):
                ids, stops = decode(payload).astype("<u4"), np.cumsum(lengths)
                starts = stops - lengths
                tokens = [ids[a:b].tobytes() for a, b in zip(starts, stops)]
                yield pd.DataFrame({"id": names, "start": first + starts, "tokens": tokens})

    joined = blocks.select("shard", "block", "ids", "lengths", "payload").join(placed, ["shard", "block"])
    return joined.mapInPandas(decoded, f"id {kind}, start long, tokens binary").withColumnRenamed("id", id_col)

"""Compress blocks of token ids with an adaptive range coder.

A block's ids are cut into strips of equal length that are coded side by side,
one id of each strip at a time, so that numpy does the arithmetic for all
strips at once.  They share one model, which starts afresh with each block:

* order 2 predicts the id that last followed the two ids before,
* order 1 the id that last followed the one before,
* order 0 gives every id a probability by its count so far.

How often the predictions of orders 2 and 1 have been right is counted for each
combination of their recent success.  These counts mix the three orders: they
give the probabilities of taking either prediction or falling back to order 0.
"""

import struct
import zlib

import numpy as np

U = np.uint64
ID = np.uint32
WORD = U(32)
TOP = U(1 << 32)
MAX_TOTAL = 1 << 24
# An id counts this much more than one that has not occurred yet.
STEP = 16
STRIP_BITS = U(13)
MAX_STRIPS = 1 << int(STRIP_BITS)
STRIP_IDS = 256
CONTEXTS = 1 << 18
TRUST_BITS = 3
TRUST = 1 << TRUST_BITS
# Steps after which order 0 takes in the new counts.
REFRESH = 4
HEADER = struct.Struct("<4sIIII")
MAGIC = b"TOK1"


class _Model:
    """What is known before each step; coder and decoder update it alike."""

    def __init__(self, alphabet: int, strips: int):
        self.counts = np.ones(alphabet, np.int64)
        self.total = alphabet
        self.recent = np.zeros((2, strips), ID)
        # For each context the id that came last, times TRUST, plus how reliable it was.
        self.seen = [np.zeros(CONTEXTS, ID) for _ in range(2)]
        self.outcomes = np.ones((2 * TRUST * TRUST, 3), np.int64)
        self.steps = 0

    def predict(self, active: int) -> None:
        """Look up the predictions for the first ``active`` strips."""
        last, before = self.recent[:, :active]
        mixed = last * ID(0x9E3779B1) + before * ID(0x85EBCA6B) >> ID(8)
        self.slots = [(slot & ID(CONTEXTS - 1)).astype(np.int64) for slot in (last, mixed)]
        self.said = [seen[slot] for seen, slot in zip(self.seen, self.slots)]
        self.one, self.two = (said >> TRUST_BITS for said in self.said)
        trust = [said & (TRUST - 1) for said in self.said]
        self.cell = ((trust[1] * TRUST + trust[0]) * 2 + (self.one == self.two)).astype(np.int64)
        self.mix = np.zeros((len(self.outcomes), 4), U)
        np.cumsum(self.outcomes, axis=1, out=self.mix[:, 1:], dtype=U)
        self.whole = self.mix[:, 3][self.cell]
        if self.steps % REFRESH == 0:
            self.below = np.zeros(len(self.counts) + 1, U)
            np.cumsum(self.counts, out=self.below[1:], dtype=U)
        self.steps += 1

    def part(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each strip's outcome begins in the mix, and its size."""
        place = self.cell * 4 + outcome
        start = self.mix.reshape(-1)[place]
        return start, self.mix.reshape(-1)[place + 1] - start

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        self.outcomes += np.bincount(self.cell * 3 + outcome, minlength=self.outcomes.size).reshape(-1, 3)
        for slot, seen, said, guess in zip(self.slots, self.seen, self.said, (self.one, self.two)):
            trust = said & (TRUST - 1)
            seen[slot] = (ids << TRUST_BITS) + np.where(guess == ids, np.minimum(trust + 1, TRUST - 1), trust >> 1)
        self.recent[1, : len(ids)] = self.recent[0, : len(ids)]
        self.recent[0, : len(ids)] = ids
        np.add.at(self.counts, ids, STEP)
        self.total += len(ids) * STEP
        while self.total >= MAX_TOTAL:
            self.counts = (self.counts + 1) // 2
            self.total = int(self.counts.sum())


class _Range:
    """The current interval of each strip: 64 bits, of which settled words of 32 bits move out."""

    def __init__(self, strips: int):
        self.low = np.zeros(strips, U)
        self.width = np.full(strips, np.iinfo(U).max)

    def narrow(self, strips: slice | np.ndarray, unit: np.ndarray, start: np.ndarray, size: np.ndarray):
        """Keep ``size`` units from ``start`` on; yield the strips whose first word is settled.

        ``strips`` are numbers or a slice from the first strip on, which is faster.
        """
        low, width = self.low[strips] + unit * start, unit * size
        self.low[strips], self.width[strips] = low, width
        while True:
            crossing = (low ^ (low + width)) >= TOP
            settled = np.flatnonzero(~crossing | (width < TOP))
            if not len(settled):
                break
            strips = settled if isinstance(strips, slice) else strips[settled]
            low, width, crossing = low[settled], width[settled], crossing[settled]
            # An interval that is narrow and crosses a word's end is cut there.
            width = np.where(crossing, (U(0) - low) & (TOP - U(1)), width)
            yield strips, low >> WORD
            low, width = low << WORD, width << WORD
            self.low[strips], self.width[strips] = low, width


def _shape(count: int) -> tuple[int, int]:
    strips = min(MAX_STRIPS, max(1, count // STRIP_IDS))
    length = -(-count // strips) if count else 0
    return (-(-count // length) if length else 0), length


def encode(ids: np.ndarray) -> bytes:
    """Ids below 2**24 as a self-contained block."""
    strips, length = _shape(len(ids))
    alphabet = int(ids.max()) + 1 if len(ids) else 0
    model, interval = _Model(alphabet, strips), _Range(strips)
    owners, words = [], []

    def put(lanes, start, size, total):
        for settled, word in interval.narrow(lanes, interval.width[lanes] // total, start, size):
            owners.append(settled)
            words.append(word.astype("<u4"))

    padded = np.zeros(strips * length, ID)
    padded[: len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(strips, length).T)
    last = len(ids) - (strips - 1) * length
    for step in range(length):
        active = strips if step < last else strips - 1
        now = columns[step, :active]
        model.predict(active)
        outcome = np.where(now == model.two, 0, np.where(now == model.one, 1, 2))
        start, size = model.part(outcome)
        put(slice(active), start, size, model.whole)
        rest = np.flatnonzero(outcome == 2)
        start = model.below[now[rest]]
        put(rest, start, model.below[now[rest] + 1] - start, model.below[-1])
        model.learn(now, outcome)
    owners += [np.arange(strips)] * 2
    words += [(interval.low >> WORD).astype("<u4"), (interval.low & (TOP - U(1))).astype("<u4")]
    owner = np.concatenate(owners)
    stream = np.concatenate(words)[np.argsort(owner, kind="stable")]
    sizes = np.bincount(owner, minlength=strips).astype("<u4")
    header = HEADER.pack(MAGIC, len(ids), alphabet, strips, zlib.crc32(ids.astype("<u4").tobytes()))
    return header + sizes.tobytes() + stream.tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block.  Raises ValueError if the block is damaged."""
    magic, count, alphabet, strips, checksum = HEADER.unpack_from(block)
    if magic != MAGIC or strips != _shape(count)[0]:
        raise ValueError("not a block of token ids")
    length = _shape(count)[1]
    sizes = np.frombuffer(block, "<u4", strips, HEADER.size).astype(np.int64)
    stream = np.append(np.frombuffer(block, "<u4", offset=HEADER.size + 4 * strips), np.zeros(2, "<u4")).astype(U)
    model, interval = _Model(alphabet, strips), _Range(strips)
    place = np.cumsum(sizes) - sizes
    code = stream[place] << WORD | stream[place + 1]
    place += 2

    def take(lanes, total, find):
        unit = interval.width[lanes] // total
        symbol, start, size = find(code[lanes] - interval.low[lanes], unit)
        for settled, _ in interval.narrow(lanes, unit, start, size):
            code[settled] = code[settled] << WORD | stream[np.minimum(place[settled], len(stream) - 1)]
            place[settled] += 1
        return symbol

    def find_outcome(offset, unit):
        first, second = (model.mix[:, i][model.cell] * unit for i in (1, 2))
        outcome = (offset >= first).astype(np.int64) + (offset >= second)
        return outcome, *model.part(outcome)

    def find_id(offset, unit):
        # Sorted values are found faster, so each carries its place through the sorting.
        value = np.minimum(offset // unit, model.below[-1] - U(1))
        ordered = np.sort(value << STRIP_BITS | numbers[: len(value)])
        found = np.empty(len(value), np.int64)
        found[(ordered & numbers[-1]).astype(np.int64)] = np.searchsorted(model.below, ordered >> STRIP_BITS, "right") - 1
        start = model.below[found]
        return found, start, model.below[found + 1] - start

    numbers = np.arange(1 << int(STRIP_BITS), dtype=U)
    columns = np.zeros((length, strips), ID)
    last = count - (strips - 1) * length
    for step in range(length):
        active = strips if step < last else strips - 1
        model.predict(active)
        outcome = take(slice(active), model.whole, find_outcome)
        now = np.where(outcome == 0, model.two, model.one)
        rest = np.flatnonzero(outcome == 2)
        now[rest] = take(rest, model.below[-1], find_id)
        model.learn(now, outcome)
        columns[step, :active] = now
    ids = columns.T.reshape(-1)[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids

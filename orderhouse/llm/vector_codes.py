"""Compress embedding vectors to a few bytes each.

A vector's components become integers and its dimensions are cut into
``PARTS`` parts.  Each part is replaced by the number of the nearest entry in
the part's codebook, which a few rounds of k-means fit to all vectors.

Integers repeat a lot within one dimension.  So vectors are stored in blocks,
each dimension as a dictionary of its distinct integers and a number into it
for each vector.  The squared difference of every distinct integer to every
entry is computed once per block; the distance of a part is then a sum of
values looked up by the stored numbers.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.llm.common import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Larger integers count as this one, which keeps all distances within 64 bits.
LARGEST = 1 << 22
# Vectors in a block; their numbers into a dictionary fit into 16 bits.
BLOCK_ROWS = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def to_integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def part_borders(dimensions: int) -> list[int]:
    """Where the parts begin, and the end of the last; equal parts if their number divides the dimensions."""
    return [part * dimensions // PARTS for part in range(PARTS + 1)]


def _write_blocks(dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
                found = [np.unique(column, return_inverse=True) for column in to_integers(vectors).T]
                values = np.concatenate([values for values, _ in found])
                numbers = np.stack([number for _, number in found]).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("row")),
                        pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                        pa.array([values.astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([numbers.tobytes()], pa.binary()),
                    ],
                    ["rows", "sizes", "dictionary", "numbers"],
                )

    return write


class _Block:
    """A block's dictionaries (one array a dimension) and the vectors' numbers into them."""

    def __init__(self, sizes: pa.Scalar, dictionary: pa.Scalar, numbers: pa.Scalar):
        ends = np.cumsum(sizes.values.to_numpy())
        self.dictionaries = np.split(dictionary.values.to_numpy().astype(np.int64), ends[:-1])
        self.numbers = np.frombuffer(numbers.as_py(), np.uint16).reshape(len(ends), -1)

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ``codebooks`` has a row for each dimension."""
        borders = part_borders(len(codebooks))
        codes = np.zeros((PARTS, self.numbers.shape[1]), np.int64)
        errors = np.zeros_like(codes)
        for part in range(PARTS):
            distance = np.zeros((self.numbers.shape[1], codebooks.shape[1]), np.int64)
            for d in range(borders[part], borders[part + 1]):
                differences = (self.dictionaries[d][:, None] - codebooks[d]) ** 2
                distance += differences[self.numbers[d]]
            codes[part] = distance.argmin(axis=1)
            errors[part] = distance.min(axis=1)
        return codes, errors


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar | None, _Block]]:
    for batch in batches:
        rows = batch.column("rows") if "rows" in batch.schema.names else [None] * len(batch)
        for row, *block in zip(rows, *(batch.column(name) for name in ("sizes", "dictionary", "numbers"))):
            yield row, _Block(*block)


def _entry_sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each task, dimension and entry: the sum and number of the integers assigned to the entry."""
    dimensions, entries = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, assigned = np.zeros((2, dimensions, entries), np.int64)
        borders = part_borders(dimensions)
        for _, block in _blocks(batches):
            codes, _ = block.nearest(codebooks)
            for part in range(PARTS):
                for d in range(borders[part], borders[part + 1]):
                    values = block.dictionaries[d][block.numbers[d]]
                    total[d] += np.bincount(codes[part], values, entries).astype(np.int64)
                    assigned[d] += np.bincount(codes[part], minlength=entries)
        place = np.indices((dimensions, entries)).reshape(2, -1)
        columns = [place[0], place[1], total.ravel(), assigned.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["dimension", "entry", "total", "assigned"])

    return add


def _codes(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches):
            codes, errors = block.nearest(codebooks)
            digits = codes.T.astype(np.uint8).tobytes().hex()
            texts = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [rows.values, pa.array(texts, pa.string()), pa.array(errors.sum(axis=0), pa.int64())], ["row", "code", "error"]
            )

    return encode


class VectorCodes:
    """Codebooks fitted to all usable vectors of a table, and the vectors' codes.

    The codebooks start with the vectors of the ``ENTRIES`` smallest ids (nulls
    last; fewer vectors give fewer entries).  Vectors that are null or empty or
    hold a null, NaN or infinite component are left out, and so are those whose
    length is not the table's most common one, since they can't be compared.
    Columns of the table named ``code`` or ``error`` are replaced.
    """

    def __init__(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", rounds: int = ROUNDS):
        vector = vectors[vector_col]
        others = F.struct(*(vectors[name] for name in vectors.columns if name not in (vector_col, "code", "error")))
        kept = vectors.where(usable(vector)).select(others.alias("row"), vector.alias("vector"))
        lengths = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        self.dimensions = lengths["length"] if lengths else 0
        kept = kept.where(F.size("vector") == self.dimensions)
        first = kept.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
        self.codebooks = to_integers(np.array([row["vector"] for row in first], float)).reshape(len(first), self.dimensions).T
        row_type = kept.schema["row"].dataType
        self.schema = T.StructType([T.StructField("row", row_type), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
        numbers = T.ArrayType(T.IntegerType())
        blocks = T.StructType().add("rows", T.ArrayType(row_type)).add("sizes", numbers).add("dictionary", numbers).add("numbers", "binary")
        self.blocks = stored(kept.mapInArrow(_write_blocks(self.dimensions), blocks), "vector_blocks")
        for _ in range(rounds if first else 0):
            self._improve()

    def _improve(self) -> None:
        """Move each entry to the mean of the vectors nearest to it, rounded down; unused entries stay."""
        sums = self.blocks.drop("rows").mapInArrow(_entry_sums(self.codebooks), "dimension long, entry long, total long, assigned long")
        # One row for each dimension and entry, whatever the number of vectors.
        means = sums.groupBy("dimension", "entry").agg(F.sum("total").alias("total"), F.sum("assigned").alias("assigned"))
        codebooks = self.codebooks.copy()
        for row in means.where("assigned > 0").collect():
            codebooks[row["dimension"], row["entry"]] = row["total"] // row["assigned"]
        self.codebooks = codebooks

    def encoded(self) -> DataFrame:
        """Every usable vector's other columns, its ``code`` (two hex digits a part) and its squared ``error``."""
        codes = self.blocks.mapInArrow(_codes(self.codebooks), self.schema)
        return codes.select("row.*", "code", "error")

    def entries(self) -> list[list[list[int]]]:
        """The codebooks' entries by part, entry and position within the part."""
        borders = part_borders(self.dimensions)
        return [self.codebooks[start:end].T.tolist() for start, end in zip(borders, borders[1:])]

    def fingerprint(self) -> str:
        """SHA-256 of all components of the codebooks, in order and joined by commas."""
        numbers = (str(x) for part in self.entries() for entry in part for x in entry)
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()

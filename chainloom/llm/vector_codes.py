"""Vectors as short codes: each part of a vector is replaced by the number of its nearest codebook entry.

Components become whole numbers, so few distinct ones occur in a dimension.
The table is rewritten once in blocks that hold, for each dimension, a
dictionary of its distinct values and one dictionary code a row.  Assigning a
block to a codebook then takes one table a dimension, with the squared
differences of every distinct value to all entries; the distance of a part is
gathered from these tables and added up.  All rounds read the same blocks, and
only the totals of each entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom.session import materialize

#: Components of one block, about; its codes take two bytes each.
BLOCK_COMPONENTS = 1 << 21
#: Scaled components beyond this count as this.
LARGEST = 1 << 62
#: Below this, squared distances of up to 2^20 dimensions fit 64 bits.
_PLAIN = 1 << 20

_TOTALS = "dimension int, entry int, n bigint, total decimal(38,0)"


@dataclass
class Codebooks:
    """Entries of every part: an array (entries, dimensions) of whole numbers and the first dimension of each part."""

    entries: np.ndarray
    starts: np.ndarray

    def digest(self) -> str:
        """SHA-256 over all components in decimal, by part, entry and position, joined by commas."""
        parts = np.split(self.entries, self.starts[1:], axis=1)
        return hashlib.sha256(",".join(str(x) for part in parts for x in part.ravel().tolist()).encode()).hexdigest()


# ------------------------------------------------------------------ blocks


def _numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Whole numbers ``floor(scale * x)`` of equally long vectors, one row each."""
    flat = np.asarray(vectors.flatten(), np.float64)
    scaled = np.clip(np.floor(flat * scale), -float(LARGEST), float(LARGEST)).astype(np.int64)
    return scaled.reshape(len(vectors), -1)


def _blocks(vectors: DataFrame, scale: int, dimensions: int) -> DataFrame:
    """Rewrite ``id``, ``label``, ``vector`` in dictionary-coded blocks."""
    kinds = [vectors.schema[name].dataType.simpleString() for name in ("id", "label")]
    schema = "id array<{}>, label array<{}>, codes binary, sizes array<int>, values array<bigint>".format(*kinds)
    rows = min(1 << 16, max(1, BLOCK_COMPONENTS // dimensions))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                numbers = _numbers(part.column("vector"), scale)
                found = [np.unique(column, return_inverse=True) for column in numbers.T]
                codes = np.array([code for _, code in found], np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.ListArray.from_arrays([0, len(part)], part.column(name)) for name in ("id", "label")),
                        pa.array([codes.tobytes()], pa.binary()),
                        pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                        pa.array([np.concatenate([values for values, _ in found])], pa.list_(pa.int64())),
                    ],
                    ["id", "label", "codes", "sizes", "values"],
                )

    return vectors.select("id", "label", "vector").mapInArrow(run, schema)


class _Block:
    """One block's dictionaries and codes."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        sizes = np.asarray(batch.column("sizes")[row].values)
        self.values = np.split(np.asarray(batch.column("values")[row].values), np.cumsum(sizes)[:-1])
        codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.uint16)
        self.codes = codes.reshape(len(sizes), -1)

    def nearest(self, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance, each as (parts, rows); ties go to the lower entry."""
        largest = max(abs(x).max() for x in (*self.values, books.entries))
        exact = np.int64 if largest < _PLAIN else object  # whole numbers of any length where 64 bits might not do
        ends = np.append(books.starts[1:], len(self.codes))
        entry, error = [], []
        for start, end in zip(books.starts, ends):
            distance = np.zeros((self.codes.shape[1], len(books.entries)), exact)
            for d in range(start, end):
                table = (self.values[d].astype(exact)[:, None] - books.entries[:, d].astype(exact)) ** 2
                distance += table[self.codes[d]]
            best = distance.argmin(axis=1)
            entry.append(best)
            error.append(distance[np.arange(len(best)), best])
        return np.array(entry), np.array(error, exact)


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, _Block]]:
    for batch in batches:
        for row in range(len(batch)):
            yield batch, row, _Block(batch, row)


# ------------------------------------------------------------------ rounds


def _moved(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts assigned to it, rounded down; unused entries stay."""
    n_entries, dimensions = books.entries.shape
    ends = np.append(books.starts[1:], dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((n_entries, dimensions), np.int64)
        total = np.zeros((n_entries, dimensions), object)
        for _, _, block in _each_block(batches):
            entry, _ = block.nearest(books)
            for part, (start, end) in enumerate(zip(books.starts, ends)):
                n[:, start:end] += np.bincount(entry[part], minlength=n_entries)[:, None]
                for d in range(start, end):
                    # How often each distinct value went to each entry, then one product with the values.
                    size = len(block.values[d])
                    pairs = np.bincount(entry[part] * size + block.codes[d], minlength=n_entries * size)
                    used = np.flatnonzero(pairs)
                    kind = np.int64 if abs(block.values[d]).max() < 1 << 40 else object
                    sums = np.zeros(n_entries, kind)
                    np.add.at(sums, used // size, pairs[used].astype(kind) * block.values[d][used % size].astype(kind))
                    total[:, d] += sums.astype(object)
        entry, dimension = np.nonzero(n)
        sums = pa.array([str(x) for x in total[entry, dimension]], pa.string()).cast(pa.decimal128(38, 0))
        columns = [pa.array(dimension, pa.int32()), pa.array(entry, pa.int32()), pa.array(n[entry, dimension]), sums]
        yield pa.RecordBatch.from_arrays(columns, ["dimension", "entry", "n", "total"])

    sums = blocks.mapInArrow(run, _TOTALS).groupBy("dimension", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    entries = books.entries.copy()
    for dimension, entry, n, total in sums.collect():  # entries x dimensions rows at most
        entries[entry, dimension] = int(total) // n
    return Codebooks(entries, books.starts)


def _usable(vector: Column) -> Column:
    """Vectors without a null or non-finite component; not the empty one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def encode_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, Codebooks | None]:
    """Code every vector by its parts' nearest codebook entries.

    Returns the coded vectors and the codebooks.  Columns: ``id_col``,
    ``label_col``, ``code`` (two hex digits a part), ``error`` (squared
    distances of all parts) and ``label_error`` (errors summed over the rows
    of equal label; null labels count as equal).

    Components become ``floor(scale * x)``.  Every codebook starts with that
    part of the vectors of the ``entries`` smallest ids (repeated ids ordered
    by their vectors) and moves ``rounds`` times to the means of what is
    nearest to it, up to 256 entries.  Where the dimensions cannot be divided
    evenly, the first parts are longer by one; there are no more parts than
    dimensions.

    Left out are null and empty vectors, those with a null or non-finite
    component, and those whose length differs from that of the smallest id's
    vector.  Repeated rows are coded each.  Components beyond 2^62 after
    scaling count as 2^62; an error beyond 64 bits is null.  If no vector is
    left the result is empty and there are no codebooks.  Other columns are
    not looked at.
    """
    named = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = named.filter(_usable(F.col("vector")))
    first = usable.orderBy("id", "vector").limit(1).select(F.size("vector")).collect()
    dimensions = first[0][0] if first else 1
    usable = usable.filter(F.size("vector") == dimensions)
    seeds = usable.orderBy("id", "vector").limit(entries).select("vector").toArrow()
    blocks = materialize(_blocks(usable, scale, dimensions))
    books = None
    if first:
        starts = np.array([len(p) for p in np.array_split(np.arange(dimensions), min(parts, dimensions))])
        books = Codebooks(_numbers(seeds.column(0).combine_chunks(), scale), np.append(0, np.cumsum(starts)[:-1]))
        for _ in range(rounds):
            books = _moved(blocks, books)
    coded = materialize(_assigned(blocks, books, named.schema))
    # Written out first, so that Spark can split the join of a very frequent label.
    errors = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    joined = coded.join(errors.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")))
    result = joined.select(
        F.col("id").alias(id_col), F.col("label").alias(label_col), "code",
        F.col("error").try_cast("long").alias("error"), F.col("label_error").try_cast("long").alias("label_error"),
    )
    return result, books


def _assigned(blocks: DataFrame, books: Codebooks | None, named: StructType) -> DataFrame:
    schema = StructType([named["id"], named["label"]]).add("code", "string").add("error", "decimal(38,0)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, block in _each_block(batches):
            entry, error = block.nearest(books)
            codes = [bytes(c).hex() for c in entry.T.astype(np.uint8)]
            errors = pa.array([str(e) for e in error.sum(axis=0)], pa.string()).cast(pa.decimal128(38, 0))
            kept = [batch.column(name)[row].values for name in ("id", "label")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(codes, pa.string()), errors], schema.names)

    return blocks.mapInArrow(run, schema)

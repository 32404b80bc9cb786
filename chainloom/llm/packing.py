"""Best-fit packing of tokenized documents into training sequences, by minimum bin slack.

Which documents share a sequence depends on their lengths alone, so the plan
is made on the table of how many pieces have each length, which has one row
per possible length however large the corpus.  For one bin after another, a
dynamic program over bitsets of reachable sums finds the fullest combination
of the lengths left.  The combination is removed as often as the counts
allow, which is what repeating the search would do.  Pieces then take their
places by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.subwords import encoder
from chainloom.session import materialize


# ------------------------------------------------------------------ pieces


def cut_points(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` tokens: only the first may be shorter than ``capacity``."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n, capacity))]


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids.

    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Documents that fit stay whole.  Returns ``id_col``, ``piece``
    (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (unsigned 32-bit little-endian integers, as binary).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([encode(text.as_py()), end])
                rows += [
                    (doc, k, start, length, ids[start : start + length].tobytes())
                    for k, (start, length) in enumerate(cut_points(len(ids), capacity))
                ]
            columns = zip(*rows) if rows else [[]] * 5
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", *names])

    names = ["piece", "start", "length", "ids"]
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids binary")
        .withColumnRenamed("id", id_col)
    )


# ------------------------------------------------------------------ plan


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how many of each, that fill ``room`` as far as ``counts`` allow.

    Bit ``s`` of a set tells that sum ``s`` can be reached.  Lengths join from
    the longest down, copies in powers of two; walking back prefers sums
    reached before a group joined, so long pieces are placed first.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reach >> room:
            take = min(copies, left)
            steps.append((length, take, reach))
            reach |= (reach << length * take) & mask
            left -= take
            copies *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def bin_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins as (how many alike, lengths in them): every piece is placed, none twice.

    Each bin is seeded with the longest piece left, which is the hardest to
    place, and the rest of it filled by :func:`fullest_combination`.
    """
    left, patterns = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        pattern = fullest_combination({n: c for n, c in rest.items() if c}, capacity - longest)
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[n] // c for n, c in pattern.items())
        patterns.append((times, pattern))
        for n, c in pattern.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
    return patterns


def _places(patterns: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows of: first rank, first sequence, copies in a sequence, offset of the first copy.

    A row holds for the ranks up to the next row's first.
    """
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for times, pattern in patterns:
        offset = 0
        for length in sorted(pattern, reverse=True):
            copies = pattern[length]
            rows.setdefault(length, []).append((taken.get(length, 0), sequence, copies, offset))
            taken[length] = taken.get(length, 0) + copies * times
            offset += length * copies
        sequence += times
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def _place(places: dict[int, np.ndarray], lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks."""
    sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        table = places[int(length)]
        first, start, copies, begin = table[np.searchsorted(table[:, 0], ranks[at], "right") - 1].T
        bins, copy = np.divmod(ranks[at] - first, copies)
        sequence[at], offset[at] = start + bins, begin + copy * length
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` may have any other columns, but for those two names, which are
    replaced.  Lengths lie between 1 and ``capacity``, else a ValueError is
    raised.  Every row is placed once, equal rows too; sequences have no gaps
    and hold at most ``capacity``.  An empty table stays empty.

    The driver sees one count for each length.  A piece's rank among those of
    its length comes from its rank in its partition and the counts of the
    partitions before, so a length that very many pieces share is no hot key.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    held = materialize(pieces.select(*columns).withColumns({"_part": F.spark_partition_id(), "_key": F.monotonically_increasing_id()}))
    length = F.col(length_col).cast("long").alias("_length")
    per_part = materialize(held.groupBy("_part", length).agg(F.count("*").alias("_n")))
    counts = dict(per_part.groupBy("_length").agg(F.sum("_n")).collect())
    if counts and (None in counts or min(counts) < 1 or max(counts) > capacity):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = _places(bin_patterns(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_struct_array().flatten()
            names = batch.schema.names
            lengths, ranks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_length", "_rank"))
            found = [pa.array(x) for x in _place(places, lengths, ranks)]
            kept = [k for k, name in enumerate(names) if name not in ("_length", "_rank")]
            yield pa.RecordBatch.from_arrays(
                [*(table[k] for k in kept), *found], [*(names[k] for k in kept), "sequence_id", "offset"]
            )

    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("_part", "_length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # By a stored key, so that rows are numbered alike if an executor is lost and its task run again.
    in_part = Window.partitionBy("_part", "_length").orderBy("_key")
    ranked = (
        held.withColumn("_length", length)
        .withColumn("_row", F.row_number().over(in_part))
        .join(starts, ["_part", "_length"])
        .select(*columns, "_length", (F.col("_before") + F.col("_row") - 1).alias("_rank"))
    )
    schema = held.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)

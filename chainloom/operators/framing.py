"""Split raw block store files into framed payloads.

A block file is a run of frames (magic, uint32 length, payload).  The cursor
walk is per file, so it runs in ``mapInArrow`` over the file rows; every
result leaves Python as an Arrow batch no larger than one file's frames.
Files are independent, so this stage never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.functions.codec import MAGIC, DecodeError, decode_block, split_frames
from chainloom.session import map_in_small_batches

_FRAMES_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("frame_index", pa.int32()),
        ("offset", pa.int64()),
        ("payload", pa.binary()),
    ]
)

_RESULTS_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("ok", pa.bool_()),
        ("n_frames", pa.int32()),
        ("error", pa.string()),
        ("end_offset", pa.int64()),
        ("length", pa.int64()),
    ]
)


# Largest payload slice of one file handed back to Spark in one Arrow batch.
FRAME_BATCH_BYTES = 16 * 1024 * 1024


def _frames_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            frames, error = split_frames(content)
            if error is not None or not frames:
                continue
            start = 0
            while start < len(frames):
                end, size = start, 0
                while end < len(frames) and (end == start or size + frames[end][2] <= FRAME_BATCH_BYTES):
                    size += frames[end][2]
                    end += 1
                chunk = frames[start:end]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * len(chunk), pa.string()),
                        pa.array(range(start, end), pa.int32()),
                        pa.array([f[0] for f in chunk], pa.int64()),
                        pa.array([content[s : s + n] for _, s, n in chunk], pa.binary()),
                    ],
                    schema=_FRAMES_ARROW,
                )
                start = end


def _results_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: [] for name in _RESULTS_ARROW.names}
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            frames, error = split_frames(content)
            out["path"].append(path)
            out["ok"].append(error is None)
            out["n_frames"].append(len(frames) if error is None else 0)
            out["error"].append(error)
            if error is None:
                out["end_offset"].append(frames[-1][1] + frames[-1][2] if frames else 0)
            else:
                out["end_offset"].append(None)
            out["length"].append(len(content))
        yield pa.RecordBatch.from_pydict(out, schema=_RESULTS_ARROW)


_REPORT_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("ok", pa.bool_()),
        ("n_frames", pa.int32()),
        ("n_blocks", pa.int32()),
        ("n_empty", pa.int32()),
        ("n_bad", pa.int32()),
        ("ignored_bytes", pa.int64()),
    ]
)

_FOUND_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("block_hash", pa.string()),
        ("extracted", pa.bool_()),
        ("payload", pa.binary()),
    ]
)

FOUND_BLOCKS = "path string, offset bigint, length bigint, block_hash string, extracted boolean, payload binary"

FILE_REPORT = (
    "path string, ok boolean, n_frames int, n_blocks int, n_empty int, n_bad int, ignored_bytes bigint"
)


def _report_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: [] for name in _REPORT_ARROW.names}
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            frames, error = split_frames(content)
            n_blocks = n_empty = n_bad = 0
            if error is None:
                for _, start, length in frames:
                    if length == 0:
                        n_empty += 1
                        continue
                    try:
                        decode_block(content[start : start + length])
                        n_blocks += 1
                    except DecodeError:
                        n_bad += 1
            end = frames[-1][1] + frames[-1][2] if frames else 0
            out["path"].append(path)
            out["ok"].append(error is None)
            out["n_frames"].append(len(frames) if error is None else 0)
            out["n_blocks"].append(n_blocks)
            out["n_empty"].append(n_empty)
            out["n_bad"].append(n_bad)
            out["ignored_bytes"].append(len(content) - end if error is None else None)
        yield pa.RecordBatch.from_pydict(out, schema=_REPORT_ARROW)


def block_file_report(files: DataFrame) -> DataFrame:
    """Per file, in one pass over its bytes: outcome, frames, decodable,
    empty and bad payloads, and bytes left after the last frame.

    Files are independent, so this is a single map over the file scan: no
    shuffle, no join, and each file's content is read once.
    """
    return map_in_small_batches(files.select("path", "content"), _report_of_batches, FILE_REPORT)


def _blocks_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, value in zip(batch.column("path").to_pylist(), batch.column("content")):
            content = value.as_py() or b""
            extracted = {offset for offset, _, _ in split_frames(content)[0]}
            rows, size, at = [], 0, content.find(MAGIC)
            while at >= 0:
                start, length = at + 8, int.from_bytes(content[at + 4 : at + 8], "little")
                if start + length <= len(content):
                    payload = content[start : start + length]
                    try:
                        block_hash = decode_block(payload)[0]["block_hash"]
                    except DecodeError:
                        pass
                    else:
                        known = at in extracted
                        rows.append((path, at, length, block_hash, known, None if known else payload))
                        size += length
                if size >= FRAME_BATCH_BYTES:
                    yield _found_batch(rows)
                    rows, size = [], 0
                at = content.find(MAGIC, at + 1)
            if rows:
                yield _found_batch(rows)


def _found_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), _FOUND_ARROW)]
    return pa.RecordBatch.from_arrays(columns, schema=_FOUND_ARROW)


def find_blocks(files: DataFrame) -> DataFrame:
    """Every complete block of the files, whatever stands before it.

    A block starts wherever a frame's magic and length precede bytes that
    decode.  ``extracted`` tells whether :func:`split_block_frames` gives it;
    if not, ``payload`` holds its bytes.
    """
    return map_in_small_batches(files.select("path", "content"), _blocks_of_batches, FOUND_BLOCKS)


def lost_blocks(found: DataFrame) -> DataFrame:
    """Of the blocks found, those that no file gives when it is split, each once: the first copy."""
    copy = F.when(~F.col("extracted"), F.struct("path", "offset"))
    first = found.groupBy("block_hash").agg(F.max("extracted").alias("given"), F.min(copy).alias("copy"))
    first = first.filter(~F.col("given")).select("block_hash", "copy.path", "copy.offset")
    return found.filter(~F.col("extracted")).join(first, ["block_hash", "path", "offset"])


def split_block_frames(files: DataFrame) -> DataFrame:
    """One row per payload of every file that frames cleanly.

    Columns: path, frame_index (from 0), offset (of the frame's magic),
    payload.  Failed files give no rows; see :func:`route_file_results`.
    """
    return map_in_small_batches(files.select("path", "content"), _frames_of_batches, schemas.FRAMES)


def route_file_results(files: DataFrame) -> DataFrame:
    """One row per file: whether it frames cleanly, its frame count and why not.

    A file fails as a whole (ok false, n_frames 0, a reason in ``error``) when
    it ends inside a magic, a length or a payload, or declares a length of
    2^31 or more.  ``end_offset`` is where the last frame ends (0 without
    frames, null when failed).
    """
    return map_in_small_batches(files.select("path", "content"), _results_of_batches, schemas.FILE_RESULTS)


def failed_files(results: DataFrame) -> DataFrame:
    """Path and reason of every file that failed framing."""
    return results.filter(~F.col("ok")).select("path", "error")


def encode_block_hex(frames: DataFrame) -> DataFrame:
    """Each payload as one lowercase hex line, without magic and length."""
    return frames.select("path", "frame_index", F.lower(F.hex("payload")).alias("value"))

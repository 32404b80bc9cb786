"""Decode serialized blocks into a nested, typed table.

The byte walk runs once per block inside ``mapInArrow``; everything after it
(exploding transactions, hashing ids, classifying scripts, grouping) is
JVM-side Column work.  Input batches are bounded by
``spark.sql.execution.arrow.maxBytesPerBatch`` (4 MB unless the session sets
it) and output batches are cut by payload bytes, so a task never holds more
than a small slice of blocks in Python, however large its input is.

Header-only questions do not need Python at all:
:func:`decode_block_headers` reads the 80 header bytes with ``unhex``,
``substring``, ``conv`` and ``sha2``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.functions.codec import INT64_MAX, INT64_MIN, DecodeError, decode_block, hex_to_bytes, split_frames
from chainloom.session import map_in_small_batches

# Flush an Arrow batch once this many payload bytes were decoded into it; as Python objects they take about ten times that.
BATCH_BYTES = 2 * 1024 * 1024

_INPUT_T = pa.struct(
    [
        ("prev_txid", pa.string()),
        ("prev_index", pa.int64()),
        ("script", pa.binary()),
        ("sequence", pa.int64()),
    ]
)
_OUTPUT_T = pa.struct([("value", pa.int64()), ("script", pa.binary())])
_TX_T = pa.struct(
    [
        ("txid", pa.string()),
        ("version", pa.int64()),
        ("has_witness", pa.bool_()),
        ("lock_time", pa.int64()),
        ("total_out", pa.int64()),
        ("size", pa.int32()),
        ("inputs", pa.list_(_INPUT_T)),
        ("outputs", pa.list_(_OUTPUT_T)),
    ]
)
_DECODED_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("seq", pa.int64()),
        ("error", pa.string()),
        ("bad_value", pa.string()),
        ("block_hash", pa.string()),
        ("version", pa.int32()),
        ("prev_hash", pa.string()),
        ("merkle_root", pa.string()),
        ("computed_root", pa.string()),
        ("time_s", pa.int64()),
        ("bits", pa.int64()),
        ("nonce", pa.int64()),
        ("txs", pa.list_(_TX_T)),
    ]
)



class _Builder:
    """Column lists of one output batch, nested by offsets."""

    def __init__(self) -> None:
        self.blocks = {name: [] for name in _DECODED_ARROW.names if name != "txs"}
        self.tx_offsets = [0]
        self.txs = {k: [] for k in ("txid", "version", "has_witness", "lock_time", "total_out", "size")}
        self.in_offsets = [0]
        self.inputs = {k: [] for k in ("prev_txid", "prev_index", "script", "sequence")}
        self.out_offsets = [0]
        self.outputs = {k: [] for k in ("value", "script")}
        self.size = 0

    def add(self, path, seq, header, txs, error, bad_value, n_bytes) -> None:
        b = self.blocks
        b["path"].append(path)
        b["seq"].append(seq)
        b["error"].append(error)
        b["bad_value"].append(bad_value)
        b["block_hash"].append(header["block_hash"] if header else None)
        b["version"].append(header["version"] if header else None)
        b["prev_hash"].append(header["prev_hash"] if header else None)
        b["merkle_root"].append(header["merkle_root"] if header else None)
        b["computed_root"].append(header["computed_root"] if header else None)
        b["time_s"].append(header["time"] if header else None)
        b["bits"].append(header["bits"] if header else None)
        b["nonce"].append(header["nonce"] if header else None)
        t, ins, outs = self.txs, self.inputs, self.outputs
        for txid, version, has_witness, lock_time, total, tx_in, tx_out, size in txs:
            t["txid"].append(txid)
            t["version"].append(version)
            t["has_witness"].append(has_witness)
            t["lock_time"].append(lock_time)
            t["total_out"].append(total)
            t["size"].append(size)
            for prev_txid, prev_index, script, sequence in tx_in:
                ins["prev_txid"].append(prev_txid)
                ins["prev_index"].append(prev_index)
                ins["script"].append(script)
                ins["sequence"].append(sequence)
            self.in_offsets.append(len(ins["prev_txid"]))
            for value, script in tx_out:
                outs["value"].append(value)
                outs["script"].append(script)
            self.out_offsets.append(len(outs["value"]))
        self.tx_offsets.append(len(t["txid"]))
        self.size += n_bytes

    def __len__(self) -> int:
        return len(self.blocks["path"])

    def build(self) -> pa.RecordBatch:
        inputs = pa.StructArray.from_arrays(
            [pa.array(self.inputs[k], _INPUT_T.field(k).type) for k in self.inputs],
            fields=list(_INPUT_T),
        )
        outputs = pa.StructArray.from_arrays(
            [pa.array(self.outputs[k], _OUTPUT_T.field(k).type) for k in self.outputs],
            fields=list(_OUTPUT_T),
        )
        tx_cols = [pa.array(self.txs[k], _TX_T.field(k).type) for k in self.txs]
        tx_cols.append(pa.ListArray.from_arrays(pa.array(self.in_offsets, pa.int32()), inputs))
        tx_cols.append(pa.ListArray.from_arrays(pa.array(self.out_offsets, pa.int32()), outputs))
        txs = pa.StructArray.from_arrays(tx_cols, fields=list(_TX_T))
        cols = [
            pa.array(self.blocks[name], _DECODED_ARROW.field(name).type)
            for name in _DECODED_ARROW.names
            if name != "txs"
        ]
        cols.append(pa.ListArray.from_arrays(pa.array(self.tx_offsets, pa.int32()), txs))
        return pa.RecordBatch.from_arrays(cols, schema=_DECODED_ARROW)


def _decoder(from_hex: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    data_col = "value" if from_hex else "payload"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _Builder()
        for batch in batches:
            paths = batch.column("path").to_pylist()
            seqs = batch.column("seq").to_pylist()
            data = batch.column(data_col)
            for i, path in enumerate(paths):
                raw = data[i].as_py()
                try:
                    buf = hex_to_bytes(raw) if from_hex else raw
                    header, txs = decode_block(buf)
                    builder.add(path, seqs[i], header, txs, None, None, len(buf))
                except DecodeError as exc:
                    bad = raw if from_hex else None
                    builder.add(path, seqs[i], None, (), str(exc) or "undecodable", bad, 0)
                if builder.size >= BATCH_BYTES:
                    yield builder.build()
                    builder = _Builder()
        if len(builder):
            yield builder.build()

    return run


#: ``seq`` of the row that stands for a file which failed as a whole.
FAILED_FILE = -1


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    builder = _Builder()
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            data = content.as_py() or b""
            frames, error = split_frames(data)
            if error is not None:
                builder.add(path, FAILED_FILE, None, (), error, None, 0)
            for k, (_, start, length) in enumerate(frames):
                if not length:
                    continue
                try:
                    builder.add(path, k, *decode_block(data[start : start + length]), None, None, length)
                except DecodeError as exc:
                    builder.add(path, k, None, (), str(exc) or "undecodable", None, 0)
                if builder.size >= BATCH_BYTES:
                    yield builder.build()
                    builder = _Builder()
    if len(builder):
        yield builder.build()


_SUMMARY_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("seq", pa.int64()),
        ("error", pa.string()),
        ("bad_value", pa.string()),
        ("block_hash", pa.string()),
        ("version", pa.int32()),
        ("prev_hash", pa.string()),
        ("merkle_root", pa.string()),
        ("computed_root", pa.string()),
        ("time_s", pa.int64()),
        ("bits", pa.int64()),
        ("nonce", pa.int64()),
        ("n_tx", pa.int32()),
        ("n_outputs", pa.int64()),
        ("n_witness", pa.int64()),
        ("total_out", pa.int64()),
        ("coinbase_txid", pa.string()),
        ("coinbase_reward", pa.int64()),
        ("coinbase_n_outputs", pa.int32()),
    ]
)

_NULL_COINBASE_INDEX = 4294967295
_ZERO_HASH = "0" * 64


def _summary_row(path, seq, header, txs, error, bad_value) -> tuple:
    if header is None:
        return (path, seq, error, bad_value) + (None,) * 15
    total = sum(t[4] for t in txs)
    first = txs[0] if txs else None
    coinbase = (
        first is not None
        and len(first[5]) == 1
        and first[5][0][0] == _ZERO_HASH
        and first[5][0][1] == _NULL_COINBASE_INDEX
    )
    return (
        path,
        seq,
        None,
        None,
        header["block_hash"],
        header["version"],
        header["prev_hash"],
        header["merkle_root"],
        header["computed_root"],
        header["time"],
        header["bits"],
        header["nonce"],
        len(txs),
        sum(len(t[6]) for t in txs),
        sum(1 for t in txs if t[2]),
        total if INT64_MIN <= total <= INT64_MAX else None,
        first[0] if coinbase else None,
        first[4] if coinbase else None,
        len(first[6]) if coinbase else None,
    )


def _summarizer(from_hex: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    data_col = "value" if from_hex else "payload"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            seqs = batch.column("seq").to_pylist()
            data = batch.column(data_col)
            rows = []
            for i, path in enumerate(paths):
                raw = data[i].as_py()
                try:
                    header, txs = decode_block(hex_to_bytes(raw) if from_hex else raw)
                    rows.append(_summary_row(path, seqs[i], header, txs, None, None))
                except DecodeError as exc:
                    rows.append(_summary_row(path, seqs[i], None, (), str(exc) or "undecodable",
                                             raw if from_hex else None))
            columns = list(zip(*rows)) if rows else [[] for _ in _SUMMARY_ARROW.names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, _SUMMARY_ARROW)], schema=_SUMMARY_ARROW
            )

    return run


def _dealt(df: DataFrame, partitions: int | None) -> DataFrame:
    return df.repartition(partitions) if partitions else df


def decode_lines(
    lines: DataFrame, partitions: int | None = None, occurrence_ids: bool = True, by_shard: bool = False
) -> DataFrame:
    """Decode hex shard lines (``path``, ``value``) into the ``DECODED`` table.

    Each line gets a ``seq`` id that tells repeated lines apart; good lines
    carry header fields and transactions, bad ones an ``error`` and their
    text in ``bad_value``.  Streaming plans pass ``occurrence_ids=False``
    (``seq`` is then 0), since those don't apply to an unbounded input.

    Tasks follow the splits of the input.  Where those are few and large,
    ``partitions`` deals the lines over that many tasks first; ``by_shard``
    brings the lines of each shard together, a large shard's in several tasks.
    """
    seq = F.monotonically_increasing_id() if occurrence_ids else F.lit(0).cast("long")
    df = lines.select("path", "value").withColumn("seq", seq)
    df = df.hint("rebalance", "path") if by_shard else _dealt(df, partitions)
    return map_in_small_batches(df, _decoder(True), schemas.DECODED).withColumn(
        "time", F.timestamp_seconds("time_s")
    )


def decode_frames(frames: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode frame payloads (``path``, ``frame_index``, ``payload``).

    Zero-length payloads are not blocks and are dropped before decoding;
    ``seq`` is the frame index.
    """
    df = frames.filter(F.length("payload") > 0).select(
        "path", F.col("frame_index").cast("long").alias("seq"), "payload"
    )
    df = _dealt(df, partitions)
    return map_in_small_batches(df, _decoder(False), schemas.DECODED).withColumn(
        "time", F.timestamp_seconds("time_s")
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Frame and decode block files in one pass over their bytes.

    Gives the rows of :func:`decode_frames` and, for each file that failed as
    a whole, one with the reason in ``error`` and ``FAILED_FILE`` as ``seq``.
    """
    decoded = map_in_small_batches(files.select("path", "content"), _decode_files, schemas.DECODED)
    return decoded.withColumn("time", F.timestamp_seconds("time_s"))


def summarize_lines(lines: DataFrame, partitions: int | None = None, occurrence_ids: bool = True) -> DataFrame:
    """Decode hex shard lines into the block-level ``SUMMARY`` table.

    The same decoding, and so the same good and bad lines, as
    :func:`decode_lines`; only header fields and per-block counts leave
    Python, which halves the Python time and shrinks what Spark carries for
    questions about blocks rather than transactions.
    """
    seq = F.monotonically_increasing_id() if occurrence_ids else F.lit(0).cast("long")
    df = lines.select("path", "value").withColumn("seq", seq)
    df = _dealt(df, partitions)
    return map_in_small_batches(df, _summarizer(True), schemas.SUMMARY).withColumn("time", F.timestamp_seconds("time_s"))


def summarize_frames(frames: DataFrame, partitions: int | None = None) -> DataFrame:
    """Block-level summaries of frame payloads; zero-length payloads dropped."""
    df = frames.filter(F.length("payload") > 0).select(
        "path", F.col("frame_index").cast("long").alias("seq"), "payload"
    )
    df = _dealt(df, partitions)
    return map_in_small_batches(df, _summarizer(False), schemas.SUMMARY).withColumn("time", F.timestamp_seconds("time_s"))


def decode_blocks(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode blocks from hex lines (a ``value`` column) or frames (``payload``).

    Hex lines go through :func:`decode_lines`, frames through
    :func:`decode_frames`; both give the ``DECODED`` table.
    """
    if "value" in df.columns:
        return decode_lines(df, partitions)
    return decode_frames(df, partitions)


def good_blocks(decoded: DataFrame) -> DataFrame:
    """Rows that decoded into blocks."""
    return decoded.filter(F.col("error").isNull())


def verify_merkle_roots(blocks: DataFrame) -> DataFrame:
    """Whether the transactions of each block summary are those its header commits to."""
    matches = F.coalesce(F.col("computed_root") == F.col("merkle_root"), F.lit(False))
    return blocks.select("path", "block_hash", "n_tx", "merkle_root", "computed_root", matches.alias("matches"))


def quarantine_bad_blocks(decoded: DataFrame) -> DataFrame:
    """The bad-block log: shard, the line exactly as read and a reason."""
    return decoded.filter(F.col("error").isNotNull()).select(
        "path", F.col("bad_value").alias("value"), "error"
    )


# --------------------------------------------------------------------------
# Header decoding without Python
# --------------------------------------------------------------------------


def reverse_hex(h: Column) -> Column:
    """Reverse the byte order of a hex string (two digits per byte)."""
    return F.array_join(F.reverse(F.regexp_extract_all(h, F.lit("(..)"), 1)), "")


def le_uint(h: Column) -> Column:
    """Little-endian unsigned integer from hex digits."""
    return F.conv(reverse_hex(h), 16, 10).cast("long")


def decode_block_headers(lines: DataFrame) -> DataFrame:
    """Header fields and block hash of every line holding at least a header.

    A line qualifies when it is only hex digits, of even length and at least
    160 digits long; bytes after the header are not looked at.
    """
    v = F.col("value")
    ok = v.rlike("^[0-9a-fA-F]*\\z") & (F.length(v) % 2 == 0) & (F.length(v) >= 160)
    h = F.lower(F.substring(v, 1, 160))
    version = le_uint(F.substring(F.col("h"), 1, 8))
    return (
        lines.filter(ok)
        .select("path", h.alias("h"))
        .select(
            "path",
            reverse_hex(F.sha2(F.unhex(F.sha2(F.unhex("h"), 256)), 256)).alias("block_hash"),
            F.when(version >= 2**31, version - 2**32).otherwise(version).cast("int").alias("version"),
            reverse_hex(F.substring("h", 9, 64)).alias("prev_hash"),
            reverse_hex(F.substring("h", 73, 64)).alias("merkle_root"),
            F.timestamp_seconds(le_uint(F.substring("h", 137, 8))).alias("time"),
            le_uint(F.substring("h", 145, 8)).alias("bits"),
            le_uint(F.substring("h", 153, 8)).alias("nonce"),
        )
    )


# Equivalent SQL of :func:`decode_block_headers` over the selected shard lines.
BLOCK_HEADERS_SQL = """
WITH q AS (
  SELECT path, lower(substr(value, 1, 160)) AS h FROM hex_shard_lines
  WHERE path LIKE 'output/%' AND path LIKE '%.gz' AND value <> ''
    AND regexp_full_match(value, '[0-9a-fA-F]*') AND length(value) % 2 = 0 AND length(value) >= 160
), le AS (
  SELECT path, h,
    array_to_string(list_reverse(regexp_extract_all(sha256(unhex(sha256(unhex(h)))), '..')), '') AS block_hash,
    CAST(('0x' || array_to_string(list_reverse(regexp_extract_all(substr(h, 1, 8), '..')), ''))::UBIGINT AS BIGINT) AS v,
    array_to_string(list_reverse(regexp_extract_all(substr(h, 9, 64), '..')), '') AS prev_hash,
    array_to_string(list_reverse(regexp_extract_all(substr(h, 73, 64), '..')), '') AS merkle_root,
    CAST(('0x' || array_to_string(list_reverse(regexp_extract_all(substr(h, 137, 8), '..')), ''))::UBIGINT AS BIGINT) AS t,
    CAST(('0x' || array_to_string(list_reverse(regexp_extract_all(substr(h, 145, 8), '..')), ''))::UBIGINT AS BIGINT) AS bits,
    CAST(('0x' || array_to_string(list_reverse(regexp_extract_all(substr(h, 153, 8), '..')), ''))::UBIGINT AS BIGINT) AS nonce
  FROM q
)
SELECT path, block_hash,
  CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS INTEGER) AS version,
  prev_hash, merkle_root, to_timestamp(t) AS time, bits, nonce
FROM le
"""

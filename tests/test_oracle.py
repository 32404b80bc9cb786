"""Queries compared with equivalent SQL run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from chainloom.operators import decode, queue
from chainloom.plans import decoding, operations
from chainloom.sources import block_files, shards

TABLES = ["block_files", "hex_shard_lines", "shard_objects", "work_messages"]

CASES = [
    (decoding.scan_hex_shards, shards.SELECTED_SHARD_LINES_SQL),
    (decoding.decode_block_headers, decode.BLOCK_HEADERS_SQL),
    (operations.dispatch_shards, queue.SELECTED_SHARD_OBJECTS_SQL),
    (operations.delivery_report, queue.SHARD_DELIVERIES_SQL),
    (operations.undelivered_shards, queue.LISTING_QUEUE_DIFFERENCE_SQL),
    (operations.hex_lines_by_shard_object, queue.LINES_PER_SHARD_OBJECT_SQL),
    (decoding.scan_block_files, block_files.ALL_BLOCK_FILES_SQL),
]


def _norm(value):
    if hasattr(value, "timestamp"):
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    df = query(spark, folder)
    got = sorted(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == expected

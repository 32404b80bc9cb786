"""Merkle roots, ages, fee rates, address histories and traced funds against a plain-Python model."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from chainloom.operators import decode, history, tracing

UTC = datetime.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _day(seconds):
    return datetime.datetime.fromtimestamp(seconds, UTC).date()


def _rows(df, keys):
    rows = df.collect()
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_ages_at_the_edges_of_days_and_months(spark):
    start = int(datetime.datetime(2019, 1, 1, tzinfo=UTC).timestamp())
    day = 86_400
    # Created at midnight, a second later, at the end of a month; spent at once, at the turn of a month, never.
    rows = [("a", start, None), ("b", start + 1, None), ("c", start + 31 * day - 1, start + 31 * day), ("d", start + 5, start + 5),
            ("e", start + 31 * day, None)]
    lifetimes = spark.createDataFrame([(t, 0, 1, c, s) for t, c, s in rows], "txid string, output_index bigint, value bigint, created_s bigint, spent_s bigint")
    txs = spark.createDataFrame([("z", start + 370 * day)], "txid string, time_s bigint")
    got = _rows(history.unspent_age_monthly(lifetimes, txs), 2)
    date = datetime.date
    assert got[date(2019, 1, 1), 0] == (3, 3) and got[date(2019, 2, 1), 0] == (3, 3)
    assert got[date(2019, 12, 1), 1] == (1, 1) and got[date(2019, 12, 1), 0] == (2, 2)
    assert got[date(2020, 1, 1), 1] == (3, 3) and (date(2020, 1, 1), 0) not in got and max(got)[0] == date(2020, 1, 1)


def test_quantiles_of_a_group_with_most_rows_and_many_ties(spark):
    values = [("a", k % 3 * 0.5, k) for k in range(5_000)] + [("b", -1.0, 1), ("c", 2.0, 1), ("c", 1.0, 2)]
    rows = spark.createDataFrame(values, "g string, v double, k int")
    got = _rows(history.quantiles_by_rank(rows, "g", "v", "k", (1, 50, 100)), 1)
    assert got == {("a",): (5_000, 0.0, 0.5, 1.0), ("b",): (1, -1.0, -1.0, -1.0), ("c",): (2, 1.0, 1.0, 2.0)}


def test_search_with_cycles_repeated_edges_and_unknown_seeds(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")], "src string, dst string")
    seeds = spark.createDataFrame([("b",), ("b",), ("q",)], "node string")
    assert _rows(tracing.fewest_steps(edges, seeds, buckets=3), 1) == {("b",): (0,), ("q",): (0,), ("c",): (1,), ("a",): (2,), ("d",): (2,)}
    assert tracing.fewest_steps(edges, seeds.limit(0)).count() == 0


def test_search_deals_many_edges_over_several_buckets(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(tracing, "new_work_path", lambda spark, name: f"{scratch_dir}/{name}")
    node = F.col("id").cast("string")
    edges = spark.range(2_000_000).select(node.alias("src"), F.concat(F.lit("to "), node).alias("dst"))
    seeds = spark.createDataFrame([("7",)], "node string")
    assert _rows(tracing.fewest_steps(edges, seeds), 1) == {("7",): (0,), ("to 7",): (1,)}
    per_bucket = spark.read.parquet(f"{scratch_dir}/search/edges").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in per_bucket) == 2_000_000 and max(r["count"] for r in per_bucket) < 1_000_000

"""One property graph from a conversion's elements: each vertex and each edge once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.session import materialize

#: Edges with an end that is composed from a hash and may not have been decoded: the end, and the label it should have.
#: Both ends of all other edges come from the same row as the edge.
OPEN_ENDS = {"PREVIOUS": ("dst", "block"), "SPENT": ("src", "txout")}


def merge_elements(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge repeated graph elements into a table of vertices and one of edges.

    Vertices are the same when label and id are, edges when label, source and
    target are.  ``n_copies`` counts what was merged, ``data`` holds the
    properties as JSON; a merged address has its key if any copy has one.
    Edges have ``complete``: whether both their ends are vertices.

    An element that occurs very often, such as a busy address, is merged in
    each task before the shuffle.  Only ends that might be missing are looked
    up, and few edges share one of those, so no vertex is a hot join key.
    """
    is_edge = F.col("src").isNotNull()
    keyed = elements.select(
        "label", F.when(~is_edge, F.col("id")).alias("id"), "src", "dst", F.get_json_object("json", "$.Data").alias("data")
    )
    # Of '{"Public_Key":...}' and '{}' the former is the smaller text.
    merged = materialize(
        keyed.groupBy("label", "id", "src", "dst").agg(F.count("*").alias("n_copies"), F.min("data").alias("data"))
    )
    vertices = merged.filter(~is_edge).select("label", "id", "n_copies", "data")
    edges = merged.filter(is_edge).select("label", "src", "dst", "n_copies", "data")
    closed = edges.filter(~F.col("label").isin(*OPEN_ENDS)).withColumn("complete", F.lit(True))
    for label, (end, wanted) in OPEN_ENDS.items():
        ends = vertices.filter(F.col("label") == wanted).select(F.col("id").alias(end), F.lit(True).alias("found"))
        looked_up = edges.filter(F.col("label") == label).join(ends, end, "left")
        closed = closed.unionByName(looked_up.withColumn("complete", F.coalesce("found", F.lit(False))).drop("found"))
    return vertices, closed

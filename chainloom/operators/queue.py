"""Work distribution over shard objects: listing selection and delivery log.

Shards are handed out one per work item; delivery is at least once, so a
shard may be delivered several times.  These views audit that process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.sources.shards import DEFAULT_PREFIX, is_selected_shard


def dispatch_shards(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One work item per distinct selected object name, with its listing count."""
    return (
        objects.filter(is_selected_shard(F.col("name"), prefix))
        .groupBy("name")
        .agg(F.count("*").alias("n_listed"))
    )


def delivery_report(messages: DataFrame) -> DataFrame:
    """Per shard: messages, deliveries, whether any was redelivered, and when."""
    return (
        messages.groupBy("shard")
        .agg(
            F.countDistinct("msg_id").alias("n_messages"),
            F.countDistinct("msg_id", "delivery_no").alias("n_deliveries"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
        )
        .select(
            "shard",
            "n_messages",
            "n_deliveries",
            (F.col("n_deliveries") > F.col("n_messages")).alias("redelivered"),
            "first_delivered",
            "last_delivered",
        )
    )


def delivered_shards(messages: DataFrame) -> DataFrame:
    """The distinct shard names the queue delivered."""
    return messages.select(F.col("shard").alias("name")).distinct()


def undelivered_shards(objects: DataFrame, messages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Names only the listing selects, or only the queue delivered."""
    listed = dispatch_shards(objects, prefix).select("name", F.lit(True).alias("in_listing"))
    delivered = delivered_shards(messages).withColumn("in_queue", F.lit(True))
    return (
        listed.join(delivered, "name", "full_outer")
        .filter(F.col("in_listing").isNull() | F.col("in_queue").isNull())
        .select("name", F.when(F.col("in_queue").isNull(), "listed_only").otherwise("delivered_only").alias("side"))
    )


def hex_lines_by_shard_object(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Lines per listed object, and lines whose object the listing lacks."""
    per_path = lines.groupBy(F.col("path").alias("name")).agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("value") == "").alias("n_empty")
    )
    listed = objects.select("name").distinct().withColumn("listed", F.lit(True))
    return listed.join(per_path, "name", "full_outer").select(
        "name",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.col("n_empty"), F.lit(0)).alias("n_empty"),
    )


# Equivalent SQL for the views above, over tables registered under their own
# names; tests run it in DuckDB and compare.

SELECTED_SHARD_OBJECTS_SQL = """
SELECT name, count(*) AS n_listed
FROM shard_objects
WHERE name LIKE 'output/%' AND name LIKE '%.gz'
GROUP BY name
"""

SHARD_DELIVERIES_SQL = """
SELECT shard,
       count(DISTINCT msg_id) AS n_messages,
       count(DISTINCT CAST(msg_id AS VARCHAR) || ':' || CAST(delivery_no AS VARCHAR)) AS n_deliveries,
       count(DISTINCT CAST(msg_id AS VARCHAR) || ':' || CAST(delivery_no AS VARCHAR))
         > count(DISTINCT msg_id) AS redelivered,
       min(delivered_at) AS first_delivered,
       max(delivered_at) AS last_delivered
FROM work_messages
GROUP BY shard
"""

LISTING_QUEUE_DIFFERENCE_SQL = """
WITH listed AS (
  SELECT DISTINCT name FROM shard_objects WHERE name LIKE 'output/%' AND name LIKE '%.gz'
), delivered AS (
  SELECT DISTINCT shard AS name FROM work_messages
)
SELECT name, 'listed_only' AS side FROM listed WHERE name NOT IN (SELECT name FROM delivered)
UNION ALL
SELECT name, 'delivered_only' AS side FROM delivered WHERE name NOT IN (SELECT name FROM listed)
"""

LINES_PER_SHARD_OBJECT_SQL = """
WITH per_path AS (
  SELECT path AS name, count(*) AS n_lines, count(*) FILTER (WHERE value = '') AS n_empty
  FROM hex_shard_lines GROUP BY path
), listed AS (
  SELECT DISTINCT name FROM shard_objects
)
SELECT coalesce(l.name, p.name) AS name,
       l.name IS NOT NULL AS listed,
       coalesce(p.n_lines, 0) AS n_lines,
       coalesce(p.n_empty, 0) AS n_empty
FROM listed l FULL OUTER JOIN per_path p ON l.name = p.name
"""

"""Command line for the conversion jobs, for use with ``spark-submit``.

::

    spark-submit --py-files chainloom.zip chainloom/__main__.py extract-blocks IN OUT ERRORS [--n 1800]
    spark-submit ... chainloom/__main__.py build-graph SHARD_ROOT OUT [--prefix output/]
    spark-submit ... chainloom/__main__.py blocks-to-graph IN OUT ERRORS
    spark-submit ... chainloom/__main__.py blocks-to-compact-nodes IN OUT ERRORS [--n 50]
    spark-submit ... chainloom/__main__.py stream-graph SHARD_ROOT OUT CHECKPOINT [--max-files 16]
    spark-submit ... chainloom/__main__.py dispatch-shards LISTING ITEMS

With a local session, ``python -m chainloom <job> ...`` does the same.

``IN`` is a folder (or glob) of block store files; ``SHARD_ROOT`` is the
folder whose ``output/`` prefix holds the gzip hex shards.  ``OUT`` receives
``epgm/label=<label>/``, ``bad_blocks/`` and ``report/``.  ``LISTING`` is a
Parquet table of object names (column ``name``).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from chainloom.plans import jobs
from chainloom.sources.block_files import scan_block_files
from chainloom.sources.shards import DEFAULT_PREFIX, read_shard_folder
from chainloom.streaming import shard_stream


def _graph_output(out: str) -> jobs.GraphOutput:
    out = out.rstrip("/")
    return jobs.GraphOutput(f"{out}/epgm", f"{out}/bad_blocks", f"{out}/report")


def main(argv: list[str] | None = None) -> None:
    """Parse the job and its paths, start or join a session, and run the job."""
    parser = argparse.ArgumentParser(prog="chainloom", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("extract-blocks", help="block files to gzip hex shards and a failed-file report")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("errors")
    p.add_argument("--n", type=int, default=1800, help="number of shard files")
    p.add_argument("--name-glob", default=None, help="keep only matching file names, e.g. blk*.dat")

    p = sub.add_parser("build-graph", help="hex shards to graph elements by label")
    p.add_argument("shard_root")
    p.add_argument("output")
    p.add_argument("--prefix", default=DEFAULT_PREFIX)

    p = sub.add_parser("blocks-to-graph", help="block files straight to graph elements")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("errors")
    p.add_argument("--name-glob", default=None)

    p = sub.add_parser("blocks-to-compact-nodes", help="block files to compact nodes")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("errors")
    p.add_argument("--n", type=int, default=50, help="most output files")
    p.add_argument("--name-glob", default=None)

    p = sub.add_parser("stream-graph", help="convert shards as they arrive")
    p.add_argument("shard_root")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("--max-files", type=int, default=16)
    p.add_argument("--prefix", default=DEFAULT_PREFIX)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    p = sub.add_parser("dispatch-shards", help="publish one work item per selected shard object")
    p.add_argument("listing")
    p.add_argument("items")
    p.add_argument("--prefix", default=DEFAULT_PREFIX)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"chainloom {args.job}").getOrCreate()
    result = None
    if args.job == "extract-blocks":
        files = scan_block_files(spark, args.input, args.name_glob)
        jobs.extract_blocks(files, args.output, args.errors, args.n)
    elif args.job == "build-graph":
        lines = read_shard_folder(spark, args.shard_root, args.prefix)
        result = jobs.build_graph(lines, _graph_output(args.output), args.prefix)
    elif args.job == "blocks-to-graph":
        files = scan_block_files(spark, args.input, args.name_glob)
        result = jobs.blocks_to_graph(files, _graph_output(args.output), args.errors)
    elif args.job == "blocks-to-compact-nodes":
        files = scan_block_files(spark, args.input, args.name_glob)
        jobs.blocks_to_compact_nodes(files, args.output, args.errors, args.n)
    elif args.job == "stream-graph":
        out = _graph_output(args.output)
        stream = shard_stream.read_shard_stream(spark, f"{args.shard_root.rstrip('/')}", args.max_files)
        query = shard_stream.stream_graph(
            stream, out.elements, out.bad_blocks, args.checkpoint, args.prefix, available_now=not args.continuous
        )
        if args.continuous:
            query.awaitTermination()
    elif args.job == "dispatch-shards":
        objects = spark.read.parquet(args.listing)
        result = {"published": jobs.dispatch_shards(objects, args.items, args.prefix)}
    if result is not None:
        print(json.dumps({k: (v if isinstance(v, (int, float, str)) else str(v)) for k, v in dict(result).items()}))


if __name__ == "__main__":
    main()

"""Command line: run one named job over a folder of landed tables.

    python -m tickwright JOB FOLDER OUTPUT [--master local[8]] [--format parquet]
    python -m tickwright --list

Batch jobs write their result to OUTPUT. Streaming jobs (``run_enriched``,
``run_feed_ingest``, ...) are started from Python with ``continuous=True``;
their query functions here run them to the end of the available input.
"""

from __future__ import annotations

import argparse
import inspect

from tickwright.plans import queries
from tickwright.session import build_session, size_shuffles
from tickwright.sinks.writers import content_bytes
from tickwright.streaming import jobs


def available() -> dict:
    found = {}
    for module in (queries, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params[:2] == ["spark", "folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.list or not args.job:
        for name in sorted(jobs_by_name):
            lines = (jobs_by_name[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {lines[0] if lines else ''}")
        return
    if not (args.folder and args.output):
        parser.error("JOB needs FOLDER and OUTPUT")
    spark = build_session(f"tickwright-{args.job}", master=args.master)
    size_shuffles(spark, content_bytes(spark, args.folder))
    result = jobs_by_name[args.job](spark, args.folder)
    result.write.mode("overwrite").format(args.format).save(args.output)
    spark.stop()


if __name__ == "__main__":
    main()

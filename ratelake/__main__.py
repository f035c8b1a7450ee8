"""Run one job from the command line.

    python -m ratelake profiling.density /data/tables
    python -m ratelake recommending.new_user_recommendations /data/tables --out /data/out/recs
    python -m ratelake streaming.streaming_rating_counts /data/tables --show 20

The job is ``<module>.<function>`` from ``ratelake.plans`` (or ``streaming``
for ``ratelake.streaming.jobs``); it receives the session and the folder of
Parquet tables.  The result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from ratelake.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit("give the job as <module>.<function>, e.g. profiling.density")
    path = "ratelake.streaming.jobs" if module == "streaming" else f"ratelake.plans.{module}"
    return getattr(importlib.import_module(path), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ratelake", description="Run one ratelake job.")
    parser.add_argument("job", help="<module>.<function>, e.g. profiling.density")
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = resolve(args.job)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

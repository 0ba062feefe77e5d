"""Command line: run one query or one replay over a warehouse folder.

    python -m epiflow list
    python -m epiflow run QUERY DATA_DIR [--show N] [--out DIR] [--master URL]
    python -m epiflow replay JOB DATA_DIR --out DIR [--master URL]

``run`` evaluates a query of ``epiflow.entrypoints`` and shows its first rows
or writes it to a new Parquet folder; ``replay`` applies one of the logged
request replays of ``epiflow.plans.writes`` and publishes the changed tables
and side outputs under ``--out``.  Without ``--master`` the session comes
from the environment (``spark-submit``) with the recommended cluster
settings; ``--master local[N]`` runs locally with test settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from epiflow import entrypoints, session
from epiflow.plans import writes


def query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == entrypoints.__name__)


def replay_names() -> list[str]:
    return sorted(name[len("run_"):] for name, _ in inspect.getmembers(writes, inspect.isfunction)
                  if name.startswith("run_") and name != "run_admin_upsert")


def build_session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("epiflow")
    if master:
        cores = master[len("local["):-1] if master.startswith("local[") else "8"
        cores = "8" if cores == "*" else cores
        builder = builder.master(master).config(map=session.local_settings(int(cores)))
    else:
        builder = builder.config(map=session.cluster_settings())
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m epiflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list queries and replays")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=query_names())
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    run.add_argument("--master")
    replay = sub.add_parser("replay", help="apply one replay and publish its outputs")
    replay.add_argument("job", choices=replay_names())
    replay.add_argument("data_dir")
    replay.add_argument("--out", required=True)
    replay.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("queries:", " ".join(query_names()))
        print("replays:", " ".join(replay_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        df = getattr(entrypoints, args.query)(spark, args.data_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
            print(f"wrote {args.out}")
        else:
            df.show(args.show, truncate=False)
    else:
        paths = getattr(writes, f"run_{args.job}")(spark, args.data_dir, args.out)
        for name, path in sorted(paths.items()):
            print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

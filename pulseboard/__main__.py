"""Run a ready-made job from the command line.

    python -m pulseboard JOB TABLES_FOLDER [--param name=value ...] [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pulseboard.plans.catalog import JOBS
from pulseboard.session import build_session


def _params(pairs: list[str]) -> dict[str, str]:
    out = {}
    for p in pairs:
        key, sep, value = p.partition("=")
        if not sep:
            raise SystemExit(f"--param needs name=value, got {p!r}")
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m pulseboard", description=__doc__.splitlines()[0])
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables", nargs="?")
    ap.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    ap.add_argument("--out", help="write the result as Parquet here")
    ap.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    ap.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables:
        ap.error("give a known job name and the tables folder (see --list)")
    spark = build_session(f"pulseboard-{args.job}", master=args.master)
    df = JOBS[args.job](spark, args.tables, **_params(args.param))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run any job of :mod:`hydrogrid.jobs` from the command line.

Usage::

    python -m hydrogrid <job> <case_dir> [--format csv] [--encoding latin1] [--out <folder>]
                        [--show N] [--param key=value ...]

The result is written as Parquet to ``--out`` when given, else its first
rows are printed. ``python -m hydrogrid --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from hydrogrid import jobs
from hydrogrid.case import Case


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hydrogrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("case_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--encoding", default="UTF-8", help="of CSV files")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[], help="job parameter key=value")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return
    if args.job not in _job_names() or not args.case_dir:
        parser.error(f"unknown job or missing case folder; jobs: {', '.join(_job_names())}")
    params = dict(p.split("=", 1) for p in args.param)
    from hydrogrid.session import build_session
    spark = build_session()
    case = Case.from_folder(spark, args.case_dir, args.format, args.encoding)
    df = getattr(jobs, args.job)(spark, case, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

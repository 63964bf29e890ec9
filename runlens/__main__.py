"""Run one job from the command line.

    python -m runlens <job> <data_dir> [--show N] [--out PATH] [--master URL]
                      [--param name=value ...]

``<job>`` is any function of ``runlens.jobs`` (for example
``win_rate_by_asc`` or ``report_card_win``); ``--param`` passes keyword
arguments such as ``min_decks=1``. The result is shown, or written as Parquet
with ``--out``. ``python -m runlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m runlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return 0
    if args.job not in _job_names() or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

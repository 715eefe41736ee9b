"""Command line: run one job over a landing folder, or the daily chain.

    python -m curricle list
    python -m curricle run kpi_approved_plans /data/landing [--out /data/out/kpi] [--show 20]
    python -m curricle refresh /data/landing /data/warehouse
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import analysis, core, curriculum, handbook, kpis, marts, monitoring, refresh, sharing, staging
from .session import build_session
from .sources import polling
from .streaming import change_capture, discipline_changes, fetch_health

MODULES = (staging, core, kpis, marts, monitoring, analysis, curriculum, handbook, sharing, polling, change_capture,
           discipline_changes, fetch_health, refresh)


def jobs() -> dict:
    """Every public job: a function of (spark, landing_dir, ...) defined in the job modules."""
    out = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "landing_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="curricle")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("landing_dir")
    r.add_argument("--out")
    r.add_argument("--show", type=int, default=20)
    f = sub.add_parser("refresh")
    f.add_argument("landing_dir")
    f.add_argument("warehouse")
    p.add_argument("--master")
    args = p.parse_args(argv)

    if args.cmd == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = build_session(args.master)
    if args.cmd == "refresh":
        refresh.daily_refresh(spark, args.landing_dir, args.warehouse).show(100, truncate=False)
        return 0
    df = jobs()[args.job](spark, args.landing_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

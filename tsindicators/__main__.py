"""Run one job from the command line or with spark-submit.

    python -m tsindicators monthly_summary /data/warehouse --output /data/out/summary
    spark-submit --py-files tsindicators.zip tsindicators/__main__.py kpi_cards /data/warehouse

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing what is there).
"""

from __future__ import annotations

import argparse
import importlib

from tsindicators.session import build_session

MODULES = (
    "transforms",
    "quality",
    "vintage",
    "views",
    "stored",
    "ingest",
    "load",
    "reports",
    "analysis",
    "sketches",
    "streams",
)


def find_job(name: str):
    """The job function of that name in ``tsindicators.plans``."""
    for mod in MODULES:
        module = importlib.import_module(f"tsindicators.plans.{mod}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    known = sorted(
        {
            n
            for mod in MODULES
            for n, f in vars(importlib.import_module(f"tsindicators.plans.{mod}")).items()
            if callable(f)
            and getattr(f, "__module__", "") == f"tsindicators.plans.{mod}"
            and not n.startswith("_")
        }
    )
    raise SystemExit(f"unknown job: {name}; jobs: {', '.join(known)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tsindicators", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. monthly_summary or append_uf")
    parser.add_argument("base_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tsindicators-{args.job}")
    result = find_job(args.job)(spark, args.base_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

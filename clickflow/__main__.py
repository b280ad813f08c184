"""Run one report from the command line.

    python -m clickflow app_events.top_products /data/tables --show 20
    python -m clickflow traffic.traffic_by_domain /data/tables --out /data/reports/traffic

``<module>.<report>`` names a ``<report>_job(spark, data_dir)`` function of
``clickflow.plans.<module>``.  ``--out`` writes the result as Parquet to a new
folder; otherwise ``--show`` rows are printed.  ``--master`` is for local
runs; under ``spark-submit`` the cluster's settings apply.
"""

from __future__ import annotations

import argparse
import importlib

from clickflow.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickflow")
    parser.add_argument("report", help="<module>.<report>, e.g. app_events.top_products")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, report = args.report.partition(".")
    module = importlib.import_module(f"clickflow.plans.{module_name}")
    job = getattr(module, f"{report}_job")
    spark = build_session(args.master, app_name=f"clickflow-{report}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

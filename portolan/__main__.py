"""Run one job from the command line, e.g. with ``spark-submit``::

    spark-submit -m portolan installments.arrears_aging_report /data/latest --output /out/aging
    python -m portolan timeseries.ts_coverage /data/latest --show 20
    python -m portolan installments.loan_schedule_report /data/latest --merchant-id 11 --contract-number 42
    python -m portolan timeseries.ts_fatality_rate /data/latest --locations World Europe

The job is ``<module>.<function>`` from ``portolan.plans`` (or ``streaming.jobs.<function>``
for the streams); it receives the session and the data folder. With ``--output`` the
result is written as Parquet (replacing that folder); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function = job.rpartition(".")
    if not module_name or not function:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    package = "portolan" if module_name.startswith("streaming.") else "portolan.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    try:
        return getattr(module, function)
    except AttributeError as exc:
        raise SystemExit(f"{module.__name__} has no job {function!r}") from exc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="portolan", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. installments.arrears_aging_report")
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date (yyyy-mm-dd) for jobs that take one")
    parser.add_argument("--merchant-id", type=int, help="merchant, for jobs that can report on one contract")
    parser.add_argument("--contract-number", type=int, help="contract of that merchant")
    parser.add_argument("--locations", nargs="+", help="locations, for jobs that report on chosen ones")
    parser.add_argument("--column", help="column to count or fill, for jobs that take one")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    names = ("as_of", "merchant_id", "contract_number", "locations", "column")
    options = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
    for name in options:
        if name not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no --{name.replace('_', '-')}")
    spark = SparkSession.builder.appName(f"portolan {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

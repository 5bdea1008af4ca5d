"""Reports and jobs. Each module exposes pure ``DataFrame -> DataFrame`` functions and
job entry points taking ``(spark, data_dir)``.

- ``timeseries``: case and vaccination reports, coverage, increments, consistency checks.
- ``sales``: property-sale cleaning steps, the clean-up pipeline, sale reports, buyer
  duplicate matching.
- ``installments``: contract card, schedule, ledger, balances, arrears and aging, loan-book
  history, payment analyses, approximate aggregates, audit samples.
- ``ingest``: validation, quarantine and merge-on-read current tables.
- ``learned``: sale price model, default risk score, case forecast.
- ``month_end``: the month-end run producing every contract and loan-book report.
"""

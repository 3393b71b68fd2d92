"""The catalog jobs: ingest, cleaning, loads, reports, charts, keyed-table upkeep and exports.

Each job has a DataFrame-in, DataFrame-out core and a ``*_job(spark, folder)``
runner that reads the named tables of ``folder``.
"""

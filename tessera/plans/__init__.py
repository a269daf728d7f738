"""The jobs: hospital reports, k-NN classification and job-run analytics.

Each report is a function of DataFrames returning a lazy DataFrame, plus a
``*_job(spark, root)`` function that reads the tables it needs from
``<root>/<table>.parquet`` and runs it.
"""

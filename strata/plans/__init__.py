"""Business pipelines and analytic queries.

Every public job function takes ``(spark, folder)``, where ``folder`` holds
the landing tables as ``<name>.parquet``, and returns a DataFrame. Building
blocks with the business rules take and return DataFrames.
"""

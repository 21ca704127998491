"""strata: layered warehouse jobs (bronze, silver, gold) on Spark.

The package turns landed CSV and JSON data into typed, tested tables:

* ``sources``    reading landing tables and files, lineage, load reports, sinks
* ``functions``  column expressions (parsing, casting, hashing, dates, JSON)
* ``operators``  DataFrame-to-DataFrame building blocks (joins, dedupe,
                 incremental merges, slowly changing dimensions, checks)
* ``plans``      the business pipelines and analytic queries built from them
* ``streaming``  Structured Streaming ingestion and micro-batch merges
"""

__version__ = "0.1.0"

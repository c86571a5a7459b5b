"""viewpulse: engagement and churn analytics over page-view logs, on Spark.

The package turns raw hourly page-view log files into trusted daily tables,
engagement KPIs, data-quality and anomaly reports, churn labels, a boosted-tree
churn model with tree Shapley explanations, and model-monitoring metrics.

Layout:

* ``functions``  - reusable column expressions and distributed helpers
* ``sources``    - table and log-file readers and writers
* ``operators``  - ``DataFrame -> DataFrame`` building blocks
* ``streaming``  - Structured Streaming jobs (ingest, silver, daily upkeep)
* ``plans``      - end-to-end jobs over a folder of tables
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

"""End-to-end jobs over a folder of tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables as
``<name>.parquet`` folders (``daily_history``, ``log_lines``,
``prediction_log``). Jobs that keep or publish tables write under
``out_dir`` when given, else under the shared folder named by
``spark.checkpoint.dir``.
"""

"""Named queries over a data folder, each a function of ``(spark, data_dir)``.

A data folder holds one Parquet table per name in :data:`halfstar.sources.schemas.TABLES`. Unless
documented otherwise, queries use all ratings from 0 to 5, including duplicates. Queries that run a
job write the job's output to a new folder under ``spark.checkpoint.dir``.
"""

"""The service's batch jobs, grouped by domain. Each can be called as ``job(spark, data_dir)``."""

"""End-to-end jobs. Each ``*_job(spark, root)`` reads the lake tables under ``root``."""

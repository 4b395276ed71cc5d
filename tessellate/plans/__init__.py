"""Whole jobs: each reads the raw tables from a folder, runs its operators and
returns the result as a DataFrame (writing the tables the job is meant to
produce on the way).  Every job takes ``(spark, root)`` where ``root`` is the
folder holding one ``<table>.parquet`` per raw table."""

"""Runnable jobs over a folder of input tables, one function per job.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; maintenance
jobs also write their new store or warehouse version under the session's
checkpoint folder before returning their report.
"""

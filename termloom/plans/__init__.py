"""Batch jobs: each reads stored tables, composes operators and returns its result as a DataFrame.

Every job is called as ``job(spark, source, ...)``. ``source`` is a directory of tables, or several
directories that are searched in order. Jobs that write also take ``output``; without it they publish
to a new directory under ``spark.checkpoint.dir``.
"""

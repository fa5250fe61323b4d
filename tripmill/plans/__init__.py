"""Predefined batch jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Stateful jobs also take
``work_dir``. Reusing a directory resumes or extends a previous run; if it is omitted, a new
directory under ``spark.checkpoint.dir`` is used.
"""

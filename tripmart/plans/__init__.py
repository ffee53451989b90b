"""End-to-end jobs that compute a result from a directory of raw tables.

Every job is a function ``(spark, data_dir, output_dir=None, **options) -> DataFrame``. It always
recomputes its own result. Its inputs, such as cleaned tables or a model, are read from ``output_dir``
if an upstream job wrote them there, and are derived from ``data_dir`` otherwise. Without ``output_dir``,
a job writes to a temporary directory under ``spark.checkpoint.dir`` that is removed when the application exits.
"""

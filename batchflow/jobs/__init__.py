"""Catalog jobs with the signature ``job(spark, tables_dir) -> DataFrame``.

Each reads the input tables under ``tables_dir`` (see ``batchflow.tables``)
and returns its result lazily.  Jobs that write zones or tables do so in a
fresh folder below the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

"""Ready-made jobs over a folder of tables: each is ``f(spark, folder) -> DataFrame``.

The folder holds one Parquet table per name: ``purchase_log``,
``window_output_log``, ``batch_output_log``, ``runs``, ``shoppers`` and
``products``.  Jobs that write (streams, metric tables, generated logs)
put their files in a fresh folder under ``spark.checkpoint.dir``.
"""

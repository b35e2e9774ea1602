"""streamtally: aggregate keyed purchase logs and audit streaming jobs on Spark.

The library works on archived copies of two kinds of keyed log (Kafka's
envelope columns plus a ``test_number`` run id):

* the input log of purchase events, and
* the output logs that a window-mode or a batch-mode streaming job wrote.

It totals purchases per product by event-time window or by micro-batch,
runs those totals as Structured Streaming jobs with watermarks and
checkpoints, reconciles output logs against the input log (recounts,
lost and duplicated results), and derives throughput and latency metrics
per run.  Everything is expressed with DataFrame operations so Catalyst
plans the scans, joins and aggregations.

Packages:

* ``functions``  column expressions: clocks, JSON codecs
* ``sources``    table readers, log replay, metric sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  Structured Streaming jobs
* ``plans``      ready-made jobs over a folder of tables, ``f(spark, folder)``
"""

__version__ = "0.1.0"

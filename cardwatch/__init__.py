"""Card-transaction monitoring and fraud alerting on Spark.

Raw card authorisations (Kafka records) and fraud watchlist files flow through
three layers:

* bronze: records landed as text with their lineage,
* silver: parsed, typed and validated rows,
* gold: high-value and watchlist alerts, windowed counts, notifications.

Every transformation is a plain ``DataFrame -> DataFrame`` function that works
on batch and streaming input alike; I/O lives in :mod:`cardwatch.sources` and
:mod:`cardwatch.streaming`, and the ready-made jobs over a folder of tables are
in :mod:`cardwatch.plans.jobs`.
"""

__version__ = "0.1.0"

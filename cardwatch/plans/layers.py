"""The bronze, silver and gold layers of one folder of raw tables, as lazy batch DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts as A
from cardwatch.operators.bronze import bronze_transactions, bronze_watchlist, watchlist_records
from cardwatch.operators.silver import parsed_transactions, silver_transactions, silver_watchlist, with_event_time
from cardwatch.operators.watchlist import watchlist_entries
from cardwatch.sources.tables import TableFolder


class Layers:
    """Every dataset of the pipeline derived from the raw tables in ``tables_dir``.

    Nothing is computed until a result is used; each attribute is built once
    per instance so a query that uses a layer twice shares one plan node.
    ``now`` fixes the processing-time columns (e.g. for reproducible output).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, now: Column | None = None):
        self.spark = spark
        self.tables = TableFolder(spark, tables_dir)
        self.now = now

    @cached_property
    def envelopes(self) -> DataFrame:
        return self.tables.card_envelopes()

    @cached_property
    def cardholders(self) -> DataFrame:
        return self.tables.cardholders()

    @cached_property
    def watchlist_lines(self) -> DataFrame:
        return self.tables.watchlist_lines()

    @cached_property
    def delivery_log(self) -> DataFrame:
        return self.tables.delivery_log()

    @cached_property
    def suppressed_recipients(self) -> DataFrame:
        return self.tables.suppressed_recipients()

    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return bronze_transactions(self.envelopes, self.now)

    @cached_property
    def broker_times(self) -> DataFrame:
        """``kafka_timestamp`` of every record, without reading its payload."""
        return self.tables.read("card_envelopes").select(F.col("timestamp").alias("kafka_timestamp"))

    @cached_property
    def parsed_transactions(self) -> DataFrame:
        return parsed_transactions(self.bronze_transactions)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return silver_transactions(self.bronze_transactions, self.now)

    @cached_property
    def timed_transactions(self) -> DataFrame:
        return with_event_time(self.silver_transactions)

    @cached_property
    def bronze_watchlist(self) -> DataFrame:
        return bronze_watchlist(self.watchlist_lines, self.now)

    @cached_property
    def silver_watchlist(self) -> DataFrame:
        return silver_watchlist(self.bronze_watchlist, self.now)

    @cached_property
    def watchlist_records(self) -> DataFrame:
        """Bronze-parsed lines that keep ``source_file``, ``line_number`` and ``arrived_at``."""
        return watchlist_records(self.watchlist_lines)

    @cached_property
    def watchlist_entries(self) -> DataFrame:
        """Silver-normalised lines that keep ``source_file``, ``line_number`` and ``arrived_at``."""
        return watchlist_entries(self.watchlist_lines)

    @cached_property
    def high_value_alerts(self) -> DataFrame:
        return A.high_value_alerts(self.silver_transactions, self.cardholders, self.now)

    @cached_property
    def over_limit(self) -> DataFrame:
        return A.over_limit(self.silver_transactions, self.cardholders)

    @cached_property
    def fraud_card_alerts(self) -> DataFrame:
        return A.fraud_card_alerts(self.silver_transactions, self.silver_watchlist, self.cardholders, self.now)

    def alert_feed(self) -> DataFrame:
        """``alert_id``, ``alert_type``, ``customer_email`` rows of both alert outputs."""
        cols = ["alert_id", "alert_type", "customer_email"]
        return self.high_value_alerts.select(*cols).unionByName(self.fraud_card_alerts.select(*cols))

    def alert_types(self) -> DataFrame:
        return self.alert_feed().groupBy("alert_id").agg(F.max("alert_type").alias("alert_type"))


class MaterializedLayers(Layers):
    """Layers read from the tables a :class:`~cardwatch.streaming.StreamingPipeline`
    has written under ``pipeline_root``, instead of being derived from raw records.

    At scale this is how reports should run: the payloads were parsed once by
    the pipeline, and each report scans only the silver or gold columns it
    needs. Raw tables (cardholders, watchlist lines, delivery log) still come
    from ``tables_dir``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, pipeline_root: str, now: Column | None = None):
        super().__init__(spark, tables_dir, now)
        from cardwatch.streaming.pipeline import Lakehouse

        self.lake = Lakehouse(spark, pipeline_root)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.lake.table_path(name))

    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return self._table("bronze_transactions")

    @cached_property
    def broker_times(self) -> DataFrame:
        return self.bronze_transactions.select(F.col("timestamp").alias("kafka_timestamp"))

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return self._table("silver_transactions")

    @cached_property
    def bronze_watchlist(self) -> DataFrame:
        return self._table("bronze_watchlist")

    @cached_property
    def silver_watchlist(self) -> DataFrame:
        return self._table("silver_watchlist")

    @cached_property
    def high_value_alerts(self) -> DataFrame:
        return self._table("high_value_alerts")

    @cached_property
    def fraud_card_alerts(self) -> DataFrame:
        return self._table("fraud_card_alerts")

"""The layered pipeline as Structured Streaming queries, one checkpoint per table.

Each table is a Parquet file sink written by exactly one streaming query, and
read by the next layer as a file stream of the sink's committed files. A run
starts every query with ``availableNow``: it processes all input not yet
processed (by its checkpoint) and stops. A rerun with no new input writes
nothing; a run stopped midway resumes from the checkpoints without loss or
duplicates, because a file sink commits a batch's files and its offsets
together.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators import alerts as A
from cardwatch.operators.bronze import bronze_transactions, bronze_watchlist
from cardwatch.operators.card_activity import card_sessions
from cardwatch.operators.quality import TRANSACTION_RULES, failing_rows, observe_rules
from cardwatch.operators.silver import (
    parsed_transactions,
    silver_from_parsed,
    silver_transactions,
    silver_watchlist,
    with_event_time,
)
from cardwatch.operators.windows import MINUTE, SLIDE_STEP, SLIDE_WINDOW, WATERMARK_DELAY, stream_window_counts
from cardwatch.schemas import ENVELOPE_SCHEMA
from cardwatch.streaming.runs import run_queries, stateful_streams

# Tables in the order a run writes them: bronze, silver, gold.
TABLES = (
    "bronze_transactions",
    "bronze_watchlist",
    "silver_transactions",
    "silver_watchlist",
    "high_value_alerts",
    "fraud_card_alerts",
    "transaction_count_by_minute",
    "transaction_count_by_minute_sliding_window",
)
QUARANTINE = "rejected_transactions"
SESSIONS = "card_sessions"  # written when a run names it, or continuously
STATEFUL = ("fraud_card_alerts", "transaction_count_by_minute", "transaction_count_by_minute_sliding_window", SESSIONS)
# The stored tables that each table is made from.
MADE_FROM = {
    "silver_transactions": ("bronze_transactions",),
    QUARANTINE: ("bronze_transactions",),
    "silver_watchlist": ("bronze_watchlist",),
    "high_value_alerts": ("silver_transactions",),
    "fraud_card_alerts": ("silver_transactions", "silver_watchlist"),
    "transaction_count_by_minute": ("silver_transactions",),
    "transaction_count_by_minute_sliding_window": ("silver_transactions",),
    SESSIONS: ("silver_transactions",),
}
WRITTEN = "rows_written_"  # prefix of the observed per-table output counts
RULE_METRICS = "silver_transaction_rules"


class Lakehouse:
    """Where the pipeline's tables and checkpoints live: ``<root>/tables/<name>``
    and ``<root>/checkpoints/<name>``. ``root`` should be a shared, durable
    folder (the cluster's checkpoint folder), never a machine-local one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table_path(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)

    def checkpoint_path(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)

    def exists(self, name: str) -> bool:
        path = self.table_path(name)
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata"))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The committed rows of a table (empty before its first commit)."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.table_path(name))

    def stream(self, name: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.table_path(name))

    def count(self, name: str) -> int:
        if not self.exists(name):
            return 0
        return self.spark.read.parquet(self.table_path(name)).count()


@dataclass
class RunReport:
    """What one triggered run did."""

    rows_written: dict[str, int] = field(default_factory=dict)
    late_rows_dropped: dict[str, int] = field(default_factory=dict)
    rule_metrics: list[dict] = field(default_factory=list)
    state_rows: dict[str, int] = field(default_factory=dict)
    state_batches: list[dict] = field(default_factory=list)

    def state_frame(self, spark: SparkSession) -> DataFrame:
        """Per table, micro-batch and stateful operator: state rows, state bytes and rows dropped as late."""
        schema = "table_name string, batch_id bigint, started_at timestamp, operator string, state_rows bigint, state_bytes bigint, late_rows_dropped bigint"
        columns = [c.split()[0] for c in schema.split(", ")]
        return spark.createDataFrame([tuple(row[c] for c in columns) for row in self.state_batches], schema)

    def rows_written_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, int(self.rows_written.get(name, 0))) for name in TABLES]
        return spark.createDataFrame(rows, "table_name string, rows_written bigint")

    def rule_metrics_frame(self, spark: SparkSession) -> DataFrame:
        schema = "batch_id bigint, rule string, passed bigint, failed bigint"
        rows = []
        for m in self.rule_metrics:
            for rule in TRANSACTION_RULES:
                passed = int(m.get(rule.name, 0))
                rows.append((int(m["batch_id"]), rule.name, passed, int(m.get("rows", 0)) - passed))
        return spark.createDataFrame(rows, schema)


class StreamingPipeline:
    """All layers over three sources, run as triggered updates.

    ``envelopes`` returns a stream of Kafka records (the topic via
    :func:`cardwatch.sources.subscribe`, or captured records); ``watchlist_lines``
    returns a stream of ``(source_file, line)`` rows of the landing files;
    ``cardholders`` returns the customer snapshot and is called afresh for
    every run, so each run joins the current snapshot. Without ``count_state``
    the run reports have no state rows, and stateful tables are written quicker.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        envelopes: Callable[[], DataFrame],
        watchlist_lines: Callable[[], DataFrame],
        cardholders: Callable[[], DataFrame],
        watermark: str = WATERMARK_DELAY,
        max_files_per_trigger: int | None = None,
        validity: str | None = None,
        now: Column | None = None,
        join_salt_buckets: int = 8,
        count_state: bool = True,
    ):
        self.spark = spark
        self.lake = Lakehouse(spark, root)
        self.envelopes = envelopes
        self.watchlist_lines = watchlist_lines
        self.cardholders = cardholders
        self.watermark = watermark
        self.max_files = max_files_per_trigger
        self.validity = validity
        self.now = now
        self.join_salt_buckets = join_salt_buckets
        self.count_state = count_state
        self._schemas: dict[str, T.StructType] = {}
        # query names must be unique among a session's active queries
        self._tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:8]

    # Schemas of the tables follow from the operators applied to empty input.
    def schema(self, name: str) -> T.StructType:
        if not self._schemas:
            empty_env = self.spark.createDataFrame([], ENVELOPE_SCHEMA)
            bt = bronze_transactions(empty_env)
            empty_lines = self.spark.createDataFrame([], "source_file string, line string")
            bw = bronze_watchlist(empty_lines)
            self._schemas = {
                "bronze_transactions": bt.schema,
                "bronze_watchlist": bw.schema,
                "silver_transactions": silver_transactions(bt).schema,
                "silver_watchlist": silver_watchlist(bw).schema,
            }
        return self._schemas[name]

    def _sink(self, name: str, df: DataFrame, every: str | None = None) -> StreamingQuery:
        counted = df.observe(f"{WRITTEN}{name}", F.count(F.lit(1)).alias("rows"))
        writer = (
            counted.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.lake.table_path(name))
            .option("checkpointLocation", self.lake.checkpoint_path(name))
        )
        writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
        with stateful_streams(self.spark, self.count_state) if name in STATEFUL else nullcontext():
            return writer.queryName(f"cardwatch_{name}_{self._tag}").start()

    def queries(self) -> dict[str, Callable[[], DataFrame]]:
        """Every table's streaming query, by table name (each reads the table before it)."""
        customers = self.cardholders

        def silver() -> DataFrame:
            return self._read("silver_transactions")

        return {
            "bronze_transactions": lambda: bronze_transactions(self.envelopes(), self.now),
            "bronze_watchlist": lambda: bronze_watchlist(self.watchlist_lines(), self.now),
            "silver_transactions": lambda: silver_from_parsed(
                observe_rules(parsed_transactions(self._read("bronze_transactions")), RULE_METRICS), self.now
            ),
            QUARANTINE: lambda: failing_rows(parsed_transactions(self._read("bronze_transactions"))).select(
                "kafka_partition", "kafka_offset", "failed_rules", "value"
            ),
            "silver_watchlist": lambda: silver_watchlist(self._read("bronze_watchlist"), self.now),
            "high_value_alerts": lambda: A.high_value_alerts(silver(), customers(), self.now),
            "fraud_card_alerts": lambda: A.fraud_card_alerts(
                silver(),
                self._read("silver_watchlist"),
                customers(),
                self.now,
                validity=self.validity,
                watermark=self.watermark,
                salt_buckets=self.join_salt_buckets,
            ),
            "transaction_count_by_minute": lambda: stream_window_counts(
                with_event_time(silver()), size=MINUTE, delay=self.watermark
            ),
            "transaction_count_by_minute_sliding_window": lambda: stream_window_counts(
                with_event_time(silver()), size=SLIDE_WINDOW, slide=SLIDE_STEP, delay=self.watermark
            ),
            SESSIONS: lambda: card_sessions(with_event_time(silver()), delay=self.watermark),
        }

    def start(self, every: str = "1 minute") -> dict[str, StreamingQuery]:
        """Run every layer continuously, each query triggered every ``every``.

        Downstream queries need their upstream tables to exist, so a first
        triggered update (:meth:`run_once`) should have run. The cardholder
        snapshot is read when the queries start; restart them to pick up a new
        snapshot. Stop the returned queries to end the pipeline.
        """
        return {name: self._sink(name, build(), every) for name, build in self.queries().items()}

    def _read(self, name: str) -> DataFrame:
        return self.lake.stream(name, self.schema(name), self.max_files)

    def _run(self, starts: dict[str, Callable[[], StreamingQuery]], report: RunReport) -> None:
        for name, run in run_queries(self.spark, starts).items():
            for observed in run.observed:
                if observed["name"] == RULE_METRICS:
                    report.rule_metrics.append({k: v for k, v in observed.items() if k != "name"})
                elif observed["name"] == f"{WRITTEN}{name}":
                    report.rows_written[name] = report.rows_written.get(name, 0) + int(observed["rows"])
            report.state_batches += [{"table_name": name, **row} for row in run.state_batches]
            if run.late_rows_dropped or run.state_rows:
                report.late_rows_dropped[name] = run.late_rows_dropped
                report.state_rows[name] = run.state_rows

    def run_once(self, *tables: str) -> RunReport:
        """One triggered update of every layer, in order; returns the rows each table received.

        With ``tables``, only those and the tables they are made from are updated.
        """
        wanted = set(tables or (*TABLES, QUARANTINE))
        while missing := {source for name in wanted for source in MADE_FROM.get(name, ())} - wanted:
            wanted |= missing
        report = RunReport(rows_written={name: 0 for name in (*TABLES, QUARANTINE)})
        build = self.queries()
        layers = (
            ("bronze_transactions", "bronze_watchlist"),
            ("silver_transactions", QUARANTINE, "silver_watchlist"),
            (
                "high_value_alerts",
                "fraud_card_alerts",
                "transaction_count_by_minute",
                "transaction_count_by_minute_sliding_window",
                SESSIONS,
            ),
        )
        for layer in layers:
            self._run({name: partial(self._sink, name, build[name]()) for name in layer if name in wanted}, report)
        return report

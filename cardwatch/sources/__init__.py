"""Where the raw inputs come from: table folders, the Kafka topic and the watchlist landing folder."""

from cardwatch.sources.tables import TableFolder
from cardwatch.sources.kafka import kafka_options, subscribe, replay_topic
from cardwatch.sources.landing import watchlist_landing_stream, watchlist_landing_batch

__all__ = [
    "TableFolder",
    "kafka_options",
    "subscribe",
    "replay_topic",
    "watchlist_landing_stream",
    "watchlist_landing_batch",
]

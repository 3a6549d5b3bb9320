"""Readers: tables, table streams, Kafka topics and committed offsets."""

from tidepool.sources.tables import read_table, table_path
from tidepool.sources.kafka import kafka_options, read_messages
from tidepool.sources.offsets import offsets_in_force, read_from_committed_offsets

__all__ = ["read_table", "table_path", "kafka_options",
           "read_messages", "offsets_in_force", "read_from_committed_offsets"]

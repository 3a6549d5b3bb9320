"""Structured Streaming jobs: ingest, de-duplication and fraud alerts.

Every job takes a streaming DataFrame (a Kafka topic via
:func:`tidepool.sources.kafka.read_messages`, or files via
:func:`tidepool.sources.streams.read_table_stream`), output paths and a
checkpoint folder, and returns the running query. Progress, and state where
there is any, lives in the checkpoint, so a stopped or failed query resumes
where it left off.
"""

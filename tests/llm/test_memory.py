"""Text operators need little memory, however large their batches are."""

import tracemalloc

import pyarrow as pa

from tidepool.llm import phrase_index, similar_sets


def test_phrase_search_unpacks_little_text_at_a_time():
    phrases = phrase_index.Phrases([("item", "one two three")])
    batch = pa.RecordBatch.from_pydict({"text": ["one two three " + "four five six seven " * 500] * 700})
    tracemalloc.start()
    try:
        spans = [row for found in phrase_index.search_batches([batch], phrases) for row in found.column("spans").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert spans == [[{"start": 0, "end": 3}]] * 700
    assert peak < 60_000_000


def test_similar_sets_are_made_from_small_batches(spark):
    @similar_sets.with_small_footprint
    def batch_sizes(documents):
        def measure(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

        return [row["size"] for row in documents.mapInArrow(measure, "size long").collect()]

    texts = spark.range(0, 3000, numPartitions=1).selectExpr("repeat('word ', 2000) text")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    sizes = batch_sizes(texts)
    assert sum(sizes) > 30_000_000 and max(sizes) < 10_000_000
    assert spark.conf.get(setting) == before

"""Deliveries of files, streamed in several runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from repolens.streaming.deliveries import finished_deliveries, start_file_deliveries
from tests.helpers import bag

START = datetime(2026, 10, 1, 12)


def _at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def _streamed(spark, scratch, batches):
    schema = "file_path string, line_no long, arrived_at timestamp"
    for batch in batches:
        spark.createDataFrame(batch, schema).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        start_file_deliveries(stream, f"{scratch}/out", f"{scratch}/state", {"availableNow": True}).awaitTermination()
    return bag(finished_deliveries(spark, f"{scratch}/out").collect())


def test_deliveries_end_after_thirty_quiet_seconds(spark, scratch):
    rows = [
        ("a", 1, _at(0)),
        ("a", 1, _at(0)),
        ("b", 1, _at(5)),
        ("a", 2, _at(29.999999)),
        # Exactly 30 seconds later a new delivery starts.
        ("a", 3, _at(59.999999)),
        ("a", 4, _at(70)),
        ("b", 9, _at(400)),
    ]
    clock = [(None, None, _at(9000))]
    expected = bag(
        [("a", _at(0), _at(29.999999), 2), ("a", _at(59.999999), _at(70), 2), ("b", _at(5), _at(5), 1), ("b", _at(400), _at(400), 1)]
    )
    assert _streamed(spark, f"{scratch}/one", [rows + clock]) == expected
    assert _streamed(spark, f"{scratch}/many", [rows[:2], rows[2:5], rows[5:6], rows[6:], clock]) == expected

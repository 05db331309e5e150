"""How files arrive in storage, delivery by delivery.

The stream has a row per line that reached storage: ``file_path, line_no,
arrived_at``. A delivery ends when none of its file's lines has come for a while.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("lines", T.LongType()),
    ]
)

# Just short of 30 seconds: lines exactly that far apart belong to two deliveries.
GAP = "29 seconds 999 milliseconds 999 microseconds"
LATENESS = "1 minute"


def file_deliveries(arrivals: DataFrame, gap: str = GAP, lateness: str = LATENESS) -> DataFrame:
    """One row per delivery, once it has ended.

    Lines more than ``gap`` apart are in different deliveries. Copies of a row
    count once. State is kept only for deliveries that may still grow: those
    less than ``gap`` and ``lateness`` behind the newest arrival.
    """
    lines = arrivals.withWatermark("arrived_at", lateness).dropDuplicates(["file_path", "line_no", "arrived_at"])
    return (
        lines.groupBy("file_path", F.session_window("arrived_at", gap))
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("finished_at"),
            F.count("line_no").alias("lines"),
        )
        .select(DELIVERY_SCHEMA.names)
    )


def start_file_deliveries(
    arrivals: DataFrame, output: str, checkpoint: str, trigger: dict, gap: str = GAP, lateness: str = LATENESS
) -> StreamingQuery:
    """Append finished deliveries to ``output``, each once, also across restarts.

    Time goes on only with new arrivals. A row without a path ends the last
    deliveries when storage falls quiet; it is in no result.
    """
    return (
        file_deliveries(arrivals, gap, lateness)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def finished_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """The deliveries written so far."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(output).where("file_path is not null")

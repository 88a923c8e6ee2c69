"""Streaming jobs that deduplicate readings or enrich them with station positions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import HOUR
from roadflow.operators.cleaning import speed_readings, decode_valid_speeds
from roadflow.operators.records import decode_records
from roadflow.operators.sequences import max_per_key
from roadflow.operators.stations import to_position_changes, with_position_as_of
from roadflow.operators.windows import MEASUREMENT_KEY
from roadflow.schemas import STATION, column_names
from roadflow.sources import files
from roadflow.sources.tables import TimePartitioning, Table, cached
from roadflow.sources.topics import Topic
from roadflow.streaming.runs import Run

LOCATED_READING = (
    "message_id bigint, station_id bigint, event_ts timestamp, value double, "
    "longitude double, latitude double, position_at timestamp"
)
_POSITION_CHANGE = "station_id bigint, longitude double, latitude double, position_at timestamp, sequence bigint"


def measurement_table(spark: SparkSession, path: str) -> Table:
    """Return the table that ``deduplicate_measurements`` appends to."""
    schema = "station_id bigint, entry_id bigint, event_ts timestamp, value double"
    return Table(
        spark, path, schema, TimePartitioning("event_hour", "event_ts", hourly=True)
    )


def deduplicate_measurements(
    readings: DataFrame, table_path: str, run: Run
) -> StreamingQuery:
    """Append valid speed measurements to a table, skipping duplicates.

    Each batch is anti-joined against the hourly partitions covering its event times. Unlike watermark-based
    deduplication, this catches arbitrarily late duplicates and loses no readings to clock skew.
    It also makes batch replays idempotent.
    """

    def process_batch(speeds: DataFrame, _: int) -> None:
        table = measurement_table(speeds.sparkSession, table_path)
        with cached(speeds.distinct()) as incoming:
            existing = table.read_partitions(table.partitions_of(incoming))
            table.append(
                incoming.join(
                    existing,
                    [
                        incoming[key].eqNullSafe(existing[key])
                        for key in MEASUREMENT_KEY
                    ],
                    "left_anti",
                )
            )

    return run.for_each_batch(
        speed_readings(readings).select(*MEASUREMENT_KEY), process_batch
    )


def enrich_readings_with_location(
    spark: SparkSession,
    readings_topic: Topic,
    stations_topic: Topic,
    table_path: str,
    run: Run,
) -> StreamingQuery:
    """Append each valid speed reading with its station's position as of the reading's publish time.

    The streaming state holds the latest position per station and is emitted in full with every batch. The
    position history is appended to a table in the checkpoint directory, which is read only for stations with
    a reading older than their latest position. Late position updates do not change readings already written.
    """
    messages = readings_topic.subscribe(spark, "earliest", run.checkpoint)
    speeds = decode_valid_speeds(messages).select(
        "message_id", "station_id", "event_ts", "value", "published_at"
    )
    station_records = decode_records(
        stations_topic.subscribe(spark, "earliest", run.checkpoint), STATION
    )
    changes = to_position_changes(station_records, "published_at", "message_id")
    latest_positions = max_per_key(changes, ["station_id"], ["position_at", "sequence"])
    streams = {"speed": speeds, "change": changes, "newest": latest_positions}
    history_path = f"{run.checkpoint}/positions"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = run.batch_name(spark, batch_id)
        with cached(batch):
            counts_by_tag = dict(batch.groupBy("part").count().collect())
            batch_speeds, batch_changes, known_positions = (
                batch.filter(col("part") == tag).select(*streams[tag].columns)
                for tag in streams
            )
            if "change" in counts_by_tag:
                files.write_batch_idempotent(
                    batch_changes.hint("rebalance"), history_path, batch_name
                )
            # A poll publishes many readings per station at the same time, so look up each distinct key only once.
            lookup_keys = batch_speeds.select("station_id", "published_at").distinct()
            historical_keys = lookup_keys.join(known_positions, "station_id").filter(
                "published_at < position_at"
            )
            if (
                cutoff_micros := historical_keys.agg(
                    unix_micros(F.max("published_at"))
                ).first()[0]
            ) is not None:
                history = files.read_batches(
                    batch.sparkSession, history_path, _POSITION_CHANGE
                )
                history = history.filter(
                    col("position_at") <= timestamp_micros(lit(cutoff_micros))
                )
                known_positions = known_positions.unionByName(
                    history.join(historical_keys, "station_id", "left_semi")
                )
            positions = with_position_as_of(
                lookup_keys, known_positions, "published_at", HOUR
            )
            enriched = batch_speeds.join(positions, ["station_id", "published_at"])
            files.write_batch_idempotent(
                enriched.select(*column_names(LOCATED_READING)), table_path, batch_name
            )

    tagged_streams = (
        stream.withColumn("part", lit(tag)) for tag, stream in streams.items()
    )
    return run.with_state(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_streams),
        process_batch,
        "complete",
    )

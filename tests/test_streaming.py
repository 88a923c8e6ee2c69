"""Test streaming jobs across micro-batches, including late data, restarts and replayed batches."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from roadflow import schemas
from roadflow.jobs.serving import look_up_windows
from roadflow.operators.maps import with_color
from roadflow.operators.windows import WINDOW_COLUMNS, WindowSettings
from roadflow.plans.dataset import Dataset
from roadflow.plans.shared_sql import DECODED_READINGS, EVENT_TS
from roadflow.sources.documents import DocumentFiles
from roadflow.sources.files import read_parquet, stream_parquet
from roadflow.sources.stores import FolderStore
from roadflow.sources.tables import Table
from roadflow.sources.topics import FolderTopic
from roadflow.streaming import alerts, consumers, current, readings, totals
from roadflow.streaming.ingest import POLLS, ingest
from roadflow.streaming.replay import replay, replay_congestion
from roadflow.streaming.runs import IMMEDIATE_INTERVAL, Run, await_queries
from tests.comparing import (
    assert_rows,
    assert_same_table,
    utc_time,
    run_sql,
    get_sql_statements,
    to_sorted_tuples,
)
from tests.datasets import MINUTE, make_message, reading, window, write_rows

ORDERED_MESSAGES_SQL = f"""WITH {DECODED_READINGS} SELECT m.*
FROM reading_messages m JOIN decoded USING (message_id) ORDER BY event_ts"""
ORDERED_READINGS_SQL = f"SELECT * FROM sensor_readings ORDER BY {EVENT_TS}"


class StreamingHarness:
    """Feed edge-case data to a job in chunks, simulating a crash before each chunk's last checkpoint commit."""

    def __init__(self, dataset: str, folder: Path):
        self.dataset, self.folder = dataset, folder
        self.inbox = str(folder / "inbox")
        self.table = str(folder / "table")
        self.run = Run(str(folder / "progress"), backlog=True)

    def deliver(
        self, statement: str, part: int, parts: int, input_dir: str = "inbox"
    ) -> None:
        rows = run_sql(statement, self.dataset)
        chunk_size = rows.num_rows // parts + 1
        (self.folder / input_dir).mkdir(exist_ok=True)
        pq.write_table(
            rows.slice(part * chunk_size, chunk_size),
            self.folder / input_dir / f"{part}.parquet",
        )

    def forget_last_batches(self) -> None:
        for commits_dir in (self.folder / "progress").rglob("commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def feed(self, statement: str, start_job, parts: int = 2) -> None:
        for part in range(parts):
            self.deliver(statement, part, parts)
            await_queries(start_job())
            self.forget_last_batches()
        await_queries(start_job())

    def check(self, result, query: str) -> None:
        assert_same_table(result, run_sql(get_sql_statements()[query], self.dataset))


@pytest.fixture
def rig(awkward, tmp_path):
    return StreamingHarness(awkward, tmp_path)


def test_archive_resumes_from_checkpoint(spark, rig):
    rig.feed(
        "SELECT * FROM reading_messages",
        lambda: consumers.archive_readings(
            spark, FolderTopic(rig.inbox), rig.table, rig.run
        ),
    )
    rig.check(
        read_parquet(spark, rig.table, schemas.ARCHIVED_READING),
        "archive_reading_messages",
    )
    assert sorted(path.name for path in Path(rig.table).glob("published*")) == [
        "published_date=2024-10-30",
        "published_date=2024-10-31",
    ]


def test_response_files_are_ingested_exactly_once_on_arrival(spark, tmp_path):
    source = DocumentFiles(str(tmp_path / "polls"))
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine_path = str(tmp_path / "quarantine")
    run = Run(str(tmp_path / "progress"), backlog=True)
    for station, feed in enumerate(["north", "south"]):
        (tmp_path / "polls" / feed).mkdir(parents=True)
        poll = {"stations": [{"id": station, "sensorValues": [{}, 7]}]}
        (tmp_path / "polls" / feed / "poll.json").write_text(json.dumps(poll, indent=2))
        await_queries(ingest(spark, POLLS, source, topic, quarantine_path, run))
    assert_rows(topic.read(spark).select("message_key"), [(b"0",), (b"1",)])
    assert_rows(
        spark.read.parquet(quarantine_path).select("station_id", "offending_text"),
        [(0, "7"), (1, "7")],
    )


def test_provisional_windows_count_replayed_batch_once(spark, rig):
    topic = FolderTopic(rig.inbox)
    rig.feed(
        "SELECT * FROM reading_messages",
        lambda: totals.publish_provisional_windows(
            spark, topic, rig.table, rig.run, "earliest"
        ),
    )
    rig.check(
        totals.provisional_table(spark, rig.table).read().select(*WINDOW_COLUMNS),
        "stream_provisional_windows",
    )


def test_feed_health_counts_replayed_batch_once(spark, rig):
    rig.feed(
        "SELECT * FROM reading_messages",
        lambda: totals.monitor_feed(spark, FolderTopic(rig.inbox), rig.table, rig.run),
    )
    rig.check(spark.read.parquet(rig.table).drop("hour"), "stream_feed_health")


def test_deduplicates_across_restarts(spark, rig):
    def start_job():
        return readings.deduplicate_measurements(
            stream_parquet(spark, rig.inbox, schemas.RECEIVED_READING),
            rig.table,
            rig.run,
        )

    rig.feed(
        "SELECT * FROM sensor_readings UNION ALL SELECT * FROM sensor_readings",
        start_job,
        parts=3,
    )
    rig.check(
        readings.measurement_table(spark, rig.table).read(), "stream_dedup_readings"
    )


def test_out_of_order_reading_does_not_overwrite_latest_speed(spark, rig):
    def start_job():
        return current.track_sensor_values(
            stream_parquet(spark, rig.inbox, schemas.RECEIVED_READING),
            rig.table,
            rig.run,
        )

    rig.feed(f"{ORDERED_READINGS_SQL} DESC", start_job)
    rig.check(
        current.sensor_table(spark, rig.table).read(), "stream_latest_sensor_values"
    )


def test_station_upsert_is_independent_of_arrival_order(spark, rig):
    rig.feed(
        "SELECT * FROM station_messages",
        lambda: current.track_stations(
            spark, FolderTopic(rig.inbox), rig.table, rig.run
        ),
    )
    current.seed_current_stations(
        spark, Dataset(spark, rig.dataset).station_store(), rig.table
    )
    rig.check(
        current.station_table(spark, rig.table).read().drop("from_topic", "sequence"),
        "station_store_upsert",
    )


def test_live_map_resumes_from_checkpoint(spark, rig):
    stations = Dataset(spark, rig.dataset).station_store()
    rig.feed(
        ORDERED_MESSAGES_SQL,
        lambda: current.track_live_map(
            spark, FolderTopic(rig.inbox), stations, rig.table, rig.run, "earliest"
        ),
    )
    rig.check(current.marker_table(spark, rig.table).read(), "stream_live_map")


def test_station_locations_survive_restart(spark, rig):
    stations = Dataset(spark, rig.dataset).stations_topic()
    rig.feed(
        "SELECT * FROM reading_messages",
        lambda: readings.enrich_readings_with_location(
            spark, FolderTopic(rig.inbox), stations, rig.table, rig.run
        ),
    )
    rig.check(
        Table(spark, rig.table, readings.LOCATED_READING).read(),
        "stream_readings_with_positions",
    )


def test_jam_alerts_are_independent_of_batch_boundaries(spark, rig):
    def start_job():
        return alerts.write_jam_alerts(
            stream_parquet(spark, rig.inbox, schemas.STORED_WINDOW), rig.table, rig.run
        )

    rig.feed(
        "SELECT * FROM stored_windows ORDER BY window_start, record_id",
        start_job,
        parts=5,
    )
    rig.check(
        Table(spark, rig.table, alerts.JAM_ALERT).read(), "stream_congestion_alerts"
    )


def test_open_sessions_survive_restart(spark, rig):
    rig.feed(
        ORDERED_READINGS_SQL,
        lambda: alerts.write_silence_alerts(
            stream_parquet(spark, rig.inbox, schemas.RECEIVED_READING),
            rig.table,
            rig.run,
        ),
    )
    rig.check(
        Table(spark, rig.table, alerts.SILENCE_ALERT).read(), "stream_silent_stations"
    )


def test_late_reading_counts_only_in_open_windows(spark, frame, tmp_path):
    batches = [
        [(1, "12:00:30")],
        [(1, "12:00:30"), (2, "12:04:00")],
        [(3, "12:00:30"), (4, "11:50:00")],
        [(9, "12:30:00")],
    ]
    rows = [
        make_message(
            batch_id, utc_time("13:00"), reading(utc_time(event_time), station)
        )
        for batch_id, batch in enumerate(batches)
        for station, event_time in batch
    ]
    rows.append(
        make_message(0, utc_time("13:00"), reading(utc_time("23:00"), 5, unit="mph"))
    )
    store = FolderStore(str(tmp_path / "store"))
    run = Run(str(tmp_path / "progress"), interval=IMMEDIATE_INTERVAL)
    dropped_count = replay(
        frame(rows, schemas.MESSAGE),
        col("message_id"),
        lambda input_dir: consumers.store_congestion(
            spark, FolderTopic(input_dir), store, run, "earliest"
        ),
    )
    expected = {1: ("11:56", 5, 2), 2: ("12:00", 5, 1), 3: ("11:59", 2, 1)}
    assert_rows(
        store.windows(spark).select("station_id", "window_start", "vehicle_count"),
        [
            (station, utc_time(first_start) + step * MINUTE, vehicle_count)
            for station, (first_start, window_count, vehicle_count) in expected.items()
            for step in range(window_count)
        ],
    )
    assert dropped_count == 3 + 5


@pytest.mark.parametrize(("max_clock_lead", "count"), [(None, 1), (300, 2)])
def test_future_timestamp_closes_all_windows_unless_filtered(
    spark, frame, tmp_path, max_clock_lead, count
):
    arrivals = [
        ("12:00:10", "12:00:00", 1),
        ("12:00:10", "14:00:00", 2),
        ("12:00:40", "12:00:30", 1),
        ("12:10", "12:10", 2),
    ]
    rows = [
        make_message(0, utc_time(arrival_time), reading(utc_time(event_time), station))
        for arrival_time, event_time, station in arrivals
    ]
    store = FolderStore(str(tmp_path / "store"))
    settings = WindowSettings(max_clock_lead=max_clock_lead)
    dropped_count = replay_congestion(
        frame(rows, schemas.MESSAGE),
        store,
        Run(str(tmp_path / "progress")),
        30,
        settings,
    )
    assert_rows(
        store.windows(spark).select("station_id", "vehicle_count"), [(1, count)] * 5
    )
    assert (
        tmp_path / "progress" / "dropped_as_late.txt"
    ).read_text() == f"{dropped_count}\n"
    assert dropped_count == (0 if max_clock_lead else 10)


def test_late_input_is_logged(spark, tmp_path, caplog):
    topic = FolderTopic(str(tmp_path / "topic"))
    store = FolderStore(str(tmp_path / "store"))
    for batch_id, event_time in enumerate(["12:30", "12:00"]):
        write_rows(
            tmp_path / "topic" / f"{batch_id}.parquet",
            [make_message(batch_id, utc_time("13:00"), reading(utc_time(event_time)))],
            schemas.MESSAGE,
        )
        with caplog.at_level(logging.WARNING, "roadflow"):
            await_queries(
                consumers.store_congestion(
                    spark,
                    topic,
                    store,
                    Run(str(tmp_path / "progress"), backlog=True),
                    "earliest",
                )
            )
    assert [record.args[-1] for record in caplog.records] == [5]


@pytest.mark.parametrize(("start", "expected"), [("earliest", "012"), ("latest", "12")])
def test_starting_offset_applies_only_to_first_run(spark, tmp_path, start, expected):
    topic = FolderTopic(str(tmp_path / "topic"))
    store = FolderStore(str(tmp_path / "store"))
    for batch_id, starting_offset in enumerate([start, "latest", "earliest"]):
        write_rows(
            tmp_path / "topic" / f"{batch_id}.parquet",
            [make_message(batch_id, utc_time("12:00"), {"station_id": batch_id})],
            schemas.MESSAGE,
        )
        await_queries(
            consumers.store_stations(
                spark,
                topic,
                store,
                Run(str(tmp_path / "progress"), backlog=True),
                starting_offset,
            )
        )
    assert_rows(store.stations(spark).select("station_id"), list(expected))


def test_batch_publish_rejects_topic_written_by_stream(spark, awkward, tmp_path):
    source = Dataset(spark, awkward).stations_topic()
    topic = FolderTopic(str(tmp_path / "topic"))
    run = Run(str(tmp_path / "progress"), backlog=True)
    await_queries(
        run.start(topic.sink(source.subscribe(spark, "earliest", run.checkpoint)))
    )
    with pytest.raises(ValueError, match="a stream publishes"):
        topic.publish(source.read(spark))


def test_streaming_sink_rejects_directory_with_batch_files(spark, awkward, tmp_path):
    source = Dataset(spark, awkward).stations_topic()
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(source.read(spark))
    with pytest.raises(ValueError, match="already holds files"):
        topic.sink(source.subscribe(spark, "earliest", str(tmp_path / "progress")))


def test_query_failure_stops_other_queries(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0.parquet",
        [window(1, 1, utc_time("12:00"))],
        schemas.STORED_WINDOW,
    )
    windows_stream = stream_parquet(spark, str(tmp_path / "in"), schemas.STORED_WINDOW)
    run = Run(str(tmp_path / "progress"))
    healthy_query = run.part("sound").start(windows_stream.writeStream.format("noop"))
    failing_query = run.part("failing").start(
        windows_stream.select(raise_error("broken")).writeStream.format("noop")
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_pre_epoch_timestamp_is_not_dropped_as_late(spark, tmp_path):
    rows = [reading("1970-01-01T00:00:00+02:00"), reading(utc_time("12:00"), 2)]
    write_rows(
        tmp_path / "topic" / "0.parquet",
        [make_message(0, utc_time("12:00"), row) for row in rows],
        schemas.MESSAGE,
    )
    received = [row | {"received_at": utc_time("12:00")} for row in rows]
    write_rows(tmp_path / "readings" / "0.parquet", received, schemas.RECEIVED_READING)
    store = FolderStore(str(tmp_path / "store"))
    run = Run(str(tmp_path / "progress"), backlog=True)
    readings_stream = stream_parquet(
        spark, str(tmp_path / "readings"), schemas.RECEIVED_READING
    )
    await_queries(
        consumers.store_congestion(
            spark,
            FolderTopic(str(tmp_path / "topic")),
            store,
            run.part("windows"),
            "earliest",
        ),
        alerts.write_silence_alerts(
            readings_stream, str(tmp_path / "silences"), run.part("silences")
        ),
    )
    reset_ts = utc_time("1969-12-31T22:00")
    assert_rows(
        store.windows(spark).select("station_id", "window_start"),
        [(1, reset_ts - n * MINUTE) for n in range(5)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "silences")),
        [(1, reset_ts, reset_ts, reset_ts + 3 * MINUTE, 1)],
    )


def test_late_reading_is_enriched_with_point_in_time_location(spark, tmp_path):
    stations = [
        make_message(
            n, utc_time(time), {"station_id": 1, "longitude": longitude, "latitude": 60}
        )
        for n, (time, longitude) in enumerate(
            [("10:00", 24), ("11:00", 25), ("12:00", 26)]
        )
    ]
    write_rows(tmp_path / "stations" / "0.parquet", stations, schemas.MESSAGE)
    topics = [FolderTopic(str(tmp_path / name)) for name in ("readings", "stations")]
    table_path = str(tmp_path / "table")
    for n, time in enumerate(["12:30", "13:00", "11:30"]):
        write_rows(
            tmp_path / "readings" / f"{n}.parquet",
            [make_message(n, utc_time(time), reading(utc_time(time)))],
            schemas.MESSAGE,
        )
        await_queries(
            readings.enrich_readings_with_location(
                spark,
                *topics,
                table_path,
                Run(str(tmp_path / "progress"), backlog=True),
            )
        )
    enriched_df = Table(spark, table_path, readings.LOCATED_READING).read()
    assert_rows(
        enriched_df.select("message_id", "longitude"), [(0, 26.0), (1, 26.0), (2, 25.0)]
    )

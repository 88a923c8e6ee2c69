"""Test FolderTopic offsets and ingest publish order using synthetic polls."""

import json

import pytest

from roadflow import schemas
from roadflow.jobs.readings import publish_catalogs, republish_readings
from roadflow.session import overridden
from roadflow.sources.documents import DocumentTable
from roadflow.sources.files import read_parquet
from roadflow.sources.topics import FolderTopic
from roadflow.streaming.consumers import DELIVERED_READING, deliver_readings
from roadflow.streaming.ingest import POLLS, ingest, publish_items
from roadflow.streaming.runs import Run, await_queries
from tests.comparing import assert_rows, utc_time, to_sorted_tuples
from tests.datasets import backdate_file, make_message, reading, write_rows


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "the topic"))


@pytest.fixture
def receive(spark, topic, tmp_path):
    """Provide a function that consumes a subscriber's backlog and returns everything it has received so far."""

    def consume(subscriber: str, starting_offset: str):
        table_path = str(tmp_path / subscriber)
        await_queries(
            deliver_readings(
                spark,
                topic,
                table_path,
                Run(f"{table_path}.progress", backlog=True),
                starting_offset,
            )
        )
        return read_parquet(spark, table_path, DELIVERED_READING)

    return consume


def poll(poll_id: int, time: str, *stations: object) -> tuple:
    return poll_id, "north", utc_time(time), json.dumps({"stations": stations})


def test_latest_offset_depends_on_existing_files_not_timestamps(
    frame, topic, receive, tmp_path
):
    topic_dir = tmp_path / "the topic"

    def add_messages(first_id: int) -> None:
        topic.publish(
            frame([make_message(first_id, utc_time("12:00"), None)], schemas.MESSAGE)
        )
        write_rows(
            topic_dir / f"{first_id}.parquet",
            [make_message(first_id + 1, utc_time("12:00"), None)],
            schemas.MESSAGE,
        )

    add_messages(0)
    files_before = set(topic_dir.rglob("*.parquet"))
    for skipped_file in topic_dir.glob("batch=*/*.parquet"):
        skipped_file.write_bytes(b"a batch that is skipped is never opened")
    assert_rows(receive("late", "latest"), [])
    add_messages(2)
    for new_file in set(topic_dir.rglob("*.parquet")) - files_before:
        backdate_file(new_file, 30)
    for starting_offset in ("earliest", "latest"):
        assert_rows(receive("late", starting_offset).select("message_id"), [(2,), (3,)])


def test_latest_offset_for_stream_written_and_single_file_topics(
    spark, topic, receive, tmp_path
):
    source = FolderTopic(str(tmp_path / "source"))
    run = Run(str(tmp_path / "progress"), backlog=True)
    for batch_id in range(2):
        write_rows(
            tmp_path / "source" / f"{batch_id}.parquet",
            [make_message(batch_id, utc_time("12:00"), None)],
            schemas.MESSAGE,
        )
        await_queries(
            run.start(topic.sink(source.subscribe(spark, "earliest", run.checkpoint)))
        )
        assert_rows(receive("late", "latest").select("message_id"), [(1,)] * batch_id)
    single_file_topic = FolderTopic(f"{source.path}/0.parquet")
    table_path = str(tmp_path / "nothing")
    await_queries(
        deliver_readings(spark, single_file_topic, table_path, run.part("one file"))
    )
    assert_rows(read_parquet(spark, table_path, DELIVERED_READING), [])


def test_named_batch_publish_is_idempotent_after_other_batches(spark, frame, topic):
    for message_id, batch_name in [(7, "a_1"), (None, None), (7, "a_1"), (3, "a_11")]:
        topic.publish(
            frame([make_message(message_id, utc_time("12:00"), None)], schemas.MESSAGE),
            batch_name,
        )
    assert_rows(topic.read(spark).select("message_id"), [(7,), (None,), (3,)])
    assert topic.next_id(spark) == 8


def test_message_ids_are_ordered_by_batch_time_poll_and_position(
    spark, topic, receive, tmp_path
):
    station = {"id": 1, "sensorValues": [{}, None, {}, 7, {}]}
    batches = [
        [
            poll(9, "12:00", station, "x", {"id": 1, "sensorValues": [{}]}),
            poll(2, "12:01"),
            poll(8, "12:00", station),
        ],
        [
            poll(5, "12:02", station),
            poll(6, "2020-01-01T00:00", station),
            poll(5, "12:02", station),
        ],
    ]
    comparison_topic = FolderTopic(str(tmp_path / "again"))
    for batch_id, batch in enumerate(batches):
        write_rows(tmp_path / "polls" / f"{batch_id}.parquet", batch, schemas.SNAPSHOT)
        for target, num_tasks, broadcast_threshold in (
            (topic, None, "10m"),
            (comparison_topic, 3, "-1"),
        ):
            source = DocumentTable(str(tmp_path / "polls"), num_tasks)
            run = Run(f"{target.path}.progress", backlog=True)
            with overridden(
                spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
            ):
                await_queries(
                    ingest(spark, POLLS, source, target, f"{target.path}.rejects", run)
                )

    received = to_sorted_tuples(
        receive("all", "earliest").select(
            "message_id", *schemas.column_names(schemas.POLL_POSITION)
        )
    )
    positions = [
        (poll_id, 0, sensor_index)
        for poll_id in (8, 9, 6, 5, 5)
        for sensor_index in (0, 2, 4)
    ]
    assert [row[1:] for row in received] == [*positions[:6], (9, 2, 0), *positions[6:]]
    assert len({row[0] for row in received}) == len(received)
    assert_rows(comparison_topic.read(spark), to_sorted_tuples(topic.read(spark)))


def test_id_assignment_prunes_sensors_column(
    monkeypatch, capsys, spark, topic, tmp_path
):
    write_rows(
        tmp_path / "polls.parquet",
        [poll(1, "12:00", {"id": 1, "sensorValues": [{}]})],
        schemas.SNAPSHOT,
    )
    polls_df = DocumentTable(str(tmp_path / "polls.parquet")).read_with_origins(
        spark, schemas.SNAPSHOT
    )
    monkeypatch.setattr(
        FolderTopic,
        "publish",
        lambda self, messages, batch: messages.explain("formatted"),
    )
    publish_items(POLLS, POLLS.parse(polls_df), topic)
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sorted("sensors" in scan for scan in scans) == [False, True]


def test_batch_jobs_assign_unique_message_ids(spark, frame, topic, tmp_path):
    catalogs = [
        (catalog_id, "north", utc_time("12:00"), '{"features": [{"id": 1}, {"id": 1}]}')
        for catalog_id in (1, 2)
    ]
    write_rows(tmp_path / "catalogs.parquet", catalogs, schemas.CATALOG)
    for _ in range(2):
        publish_catalogs(
            spark,
            DocumentTable(str(tmp_path / "catalogs.parquet")),
            topic,
            str(tmp_path / "rejects"),
        )
        republish_readings(
            frame([reading(utc_time("12:00"))] * 2, schemas.RECEIVED_READING), topic
        )
    assert topic.read(spark).select("message_id").dropna().distinct().count() == 12


def test_ingest_splits_large_backlog_into_batches(spark, topic, tmp_path):
    for poll_id in range(2):
        rows = [poll(poll_id, "12:00", {"sensorValues": [{}]})]
        write_rows(tmp_path / "polls" / f"{poll_id}.parquet", rows, schemas.SNAPSHOT)
    source = DocumentTable(str(tmp_path / "polls"), max_bytes_per_batch=1)
    run = Run(str(tmp_path / "progress"), True)
    await_queries(ingest(spark, POLLS, source, topic, str(tmp_path / "rejects"), run))
    assert (
        len(list((tmp_path / "the topic").glob("batch=*")))
        == topic.read(spark).count()
        == 2
    )

"""Tests that ingestion never loses or misclassifies a response. All malformed JSON is synthetic."""

import json
import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadflow import schemas
from roadflow.jobs.readings import publish_catalogs
from roadflow.operators.documents import find_catalog_rejects, flatten_stations
from roadflow.operators.feed_quality import profile_payloads
from roadflow.operators.records import decode_records
from roadflow.operators.stations import get_current_positions, build_position_history
from roadflow.sources.documents import DocumentFiles, DocumentTable
from roadflow.sources.files import read_batches
from roadflow.sources.listing import list_files
from roadflow.sources.stores import FolderStore
from roadflow.sources.topics import FolderTopic
from roadflow.streaming.consumers import store_stations
from roadflow.streaming.ingest import CATALOGS, POLLS, ingest
from roadflow.streaming.runs import Run, await_queries
from tests.comparing import assert_rows, utc_time, to_sorted_tuples
from tests.datasets import backdate_file, make_message, reading, write_rows

VALID_PAYLOAD = json.dumps(reading(utc_time("12:00")))


def poll(station_id: int) -> str:
    return json.dumps(
        {"stations": [{"id": station_id, "sensorValues": [{"id": 1}, 7]}]}
    )


def catalog(*features: object) -> str:
    return json.dumps({"features": features})


def drop(path: Path, body: str, days_old: int = 0) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)
    backdate_file(path, days_old)


def test_old_and_empty_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "saved polls"
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine_path = str(tmp_path / "quarantine")
    ledger_path = str(tmp_path / "ledger")
    run = Run(str(tmp_path / "progress"), backlog=True)
    file_batches = [
        [(1, poll(1), 0)],
        [(2, "", 0)],
        [(3, poll(3), 30), (4, "", 30), (5, "<html>", 8)],
        [],
    ]
    for file_batch in file_batches:
        for snapshot_id, body, days_old in file_batch:
            drop(input_dir / "far north" / f"{snapshot_id}.json", body, days_old)
        await_queries(
            ingest(
                spark,
                POLLS,
                DocumentFiles(str(input_dir)),
                topic,
                quarantine_path,
                run,
                ledger_path,
            )
        )

    body_size = len(poll(1))
    assert_rows(
        read_batches(spark, ledger_path, schemas.LEDGER).drop(
            "kind", "feed", "fetched_at", "origin"
        ),
        [
            (1, body_size, "read", 1, 1),
            (2, 0, "empty", 0, 1),
            (3, body_size, "read", 1, 1),
            (4, 0, "empty", 0, 1),
            (5, 6, "unreadable", 0, 1),
        ],
    )
    assert_rows(topic.read(spark).select("message_key"), [(b"1",), (b"3",)])
    assert_rows(
        spark.read.parquet(quarantine_path)
        .filter("level = 'document'")
        .select("snapshot_id"),
        [(2,), (4,), (5,)],
    )
    snapshots_df = DocumentFiles(str(input_dir)).read(spark, schemas.SNAPSHOT)
    assert_rows(
        snapshots_df.select("snapshot_id", "body"),
        [row[:2] for file_batch in file_batches for row in file_batch],
    )


def test_each_empty_file_is_assigned_to_one_batch_even_on_replay(spark, tmp_path):
    source = DocumentFiles(str(tmp_path / "polls"), max_files_per_batch=1)
    run = Run(str(tmp_path / "progress"), True)
    ids_per_attempt = []

    def process_batch_twice(batch_df, batch_id):
        for _ in range(2):
            ids_per_attempt.append(
                sorted(
                    row.snapshot_id
                    for row in source.completed(
                        batch_df, run.checkpoint, batch_id
                    ).collect()
                )
            )
            drop(tmp_path / "polls" / "9.json", "")

    for snapshot_id in range(3):
        drop(tmp_path / "polls" / f"{snapshot_id}.json", "", days_old=3 - snapshot_id)
    await_queries(
        run.for_each_batch(source.follow(spark, schemas.SNAPSHOT), process_batch_twice)
    )
    assert ids_per_attempt == [[0, 1, 2], [0, 1, 2], [9], [9], [], []]


def test_files_with_same_name_feed_and_mtime_are_distinguished_by_path(spark, tmp_path):
    bodies = {
        "day 1/north/1.json": poll(1),
        "day%202/north/1.json": "",
        "päivä/3/north/1.json": poll(3),
    }
    for name, body in bodies.items():
        drop(tmp_path / "saved pölls" / name, body)
        os.utime(tmp_path / "saved pölls" / name, (1e9, 1e9))
    source = DocumentFiles(str(tmp_path / "saved pölls"))
    topic = FolderTopic(str(tmp_path / "topic"))
    ledger_path = str(tmp_path / "ledger")
    run = Run(str(tmp_path / "progress"), backlog=True)
    await_queries(
        ingest(spark, POLLS, source, topic, str(tmp_path / "rejects"), run, ledger_path)
    )
    assert_rows(
        read_batches(spark, ledger_path, schemas.LEDGER).select(
            "origin", "feed", "fetched_at", "published", "rejected"
        ),
        [
            (name, "north", utc_time("2001-09-09T01:46:40"), bool(body), 1)
            for name, body in bodies.items()
        ],
    )
    assert topic.read(spark).select("message_id").distinct().count() == 2


def test_distributed_listing_matches_spark_file_discovery(spark, tmp_path):
    visible = {
        "1.json": "",
        "a/2.json": "{}",
        "a/b/c/d/3.json": "",
        "_day=1/4.json": "",
    }
    hidden = dict.fromkeys(
        [".1.json", "a/_new/5.json", "a/b/c/.d/6.json", "7._COPYING_"], ""
    )
    for name, body in (visible | hidden).items():
        drop(tmp_path / name, body)
    (tmp_path / "a" / "b" / "c" / "nothing").mkdir()
    assert_rows(
        list_files(spark, str(tmp_path)).select("file", "size"),
        [(name, len(visible[name])) for name in visible],
    )
    assert len(
        spark.read.format("binaryFile")
        .load(str(tmp_path), recursiveFileLookup=True)
        .inputFiles()
    ) == len(visible)


def test_late_arriving_parquet_file_is_ingested(spark, tmp_path):
    source = DocumentTable(str(tmp_path / "polls"))
    topic = FolderTopic(str(tmp_path / "topic"))
    for snapshot_id, days_old in enumerate([0, 30]):
        path = tmp_path / "polls" / f"{snapshot_id}.parquet"
        write_rows(
            path,
            [(snapshot_id, "north", utc_time("12:00"), poll(snapshot_id))],
            schemas.SNAPSHOT,
        )
        backdate_file(path, days_old)
        await_queries(
            ingest(
                spark,
                POLLS,
                source,
                topic,
                str(tmp_path / "rejects"),
                Run(str(tmp_path / "progress"), True),
            )
        )
    assert_rows(topic.read(spark).select("message_key"), [(b"0",), (b"1",)])


def test_same_day_runs_preserve_existing_rejects(spark, tmp_path):
    for catalog_id in (1, 2, 2):
        path = tmp_path / f"{catalog_id}.parquet"
        write_rows(
            path,
            [(catalog_id, "north", utc_time("12:00"), catalog(None))],
            schemas.CATALOG,
        )
        publish_catalogs(
            spark,
            DocumentTable(str(path)),
            FolderTopic(str(tmp_path / "topic")),
            str(tmp_path / "rejects"),
        )
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert_rows(
        rejects_df.select("catalog_id", "path"),
        [(1, "$.features[0]"), (2, "$.features[0]")],
    )


def test_timestamp_tie_resolves_to_later_record(spark, tmp_path):
    features = [
        {"id": 7, "geometry": {"coordinates": [longitude, 60, 0]}}
        for longitude in (26, 25)
    ]
    write_rows(
        tmp_path / "catalogs" / "0.parquet",
        [(1, "north", utc_time("12:00"), catalog(*features))],
        schemas.CATALOG,
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    store = FolderStore(str(tmp_path / "store"))
    source = DocumentTable(str(tmp_path / "catalogs"))
    run = Run(str(tmp_path / "progress"), backlog=True)
    await_queries(
        ingest(
            spark,
            CATALOGS,
            source,
            topic,
            str(tmp_path / "rejects"),
            run.part("ingest"),
        )
    )
    await_queries(store_stations(spark, topic, store, run.part("store")))
    assert_rows(get_current_positions(store.stations(spark)), [("7", 25.0, 60.0, 0.0)])
    assert_rows(
        build_position_history(store.stations(spark)).select("version", "longitude"),
        [(1, 26.0), (2, 25.0)],
    )


def make_messages_df(frame, payloads):
    return frame(
        [
            make_message(n, utc_time("12:00"), payload.encode())
            for n, payload in enumerate(payloads)
        ],
        schemas.MESSAGE,
    )


def test_json_object_with_leading_or_trailing_text_is_malformed(frame):
    payloads = [
        f'{VALID_PAYLOAD},"x":1',
        f'{VALID_PAYLOAD},"complete":true}} junk',
        f'7,"content":{VALID_PAYLOAD}',
        f"{VALID_PAYLOAD},{{}}",
        f"{VALID_PAYLOAD}]",
    ]
    messages_df = make_messages_df(frame, [*payloads, f" {VALID_PAYLOAD}\n"])
    decoded_df = decode_records(messages_df, schemas.READING).select(
        "malformed", "value"
    )
    assert_rows(decoded_df, [(True, None)] * len(payloads) + [(False, 50.0)])
    profile_df = profile_payloads({"readings": messages_df}).filter(
        "field IN ('', 'value')"
    )
    assert_rows(
        profile_df.select("json_type", "messages"),
        [("malformed", len(payloads)), ("number", 1)],
    )


def is_json_object(text: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


_PAYLOAD_MUTATIONS = st.tuples(
    st.integers(0, len(VALID_PAYLOAD)),
    st.integers(0, 3),
    st.text('{}[]",: 1e.-\\nult', max_size=4),
)


@given(
    st.lists(
        st.lists(_PAYLOAD_MUTATIONS, min_size=1, max_size=2), min_size=150, max_size=150
    )
)
@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
)
def test_malformed_flag_matches_strict_json_parser(frame, mutations):
    payloads = []
    for splices in mutations:
        text = VALID_PAYLOAD
        for start, length, replacement in splices:
            text = text[:start] + replacement + text[start + length :]
        payloads.append(text)
    actual = to_sorted_tuples(
        decode_records(make_messages_df(frame, payloads), schemas.READING).select(
            "message_id", "malformed"
        )
    )
    assert [
        payloads[n]
        for n, malformed in actual
        if malformed == is_json_object(payloads[n])
    ] == []


def test_duplicate_key_in_nested_object_causes_no_data_loss(frame):
    body = '{"features":[{"id":"a\\"b","geometry":{"type":"Point","type":"Point","coordinates":[25,60.5,"0"]}}]}'
    catalogs_df = frame([(1, "north", utc_time("12:00"), body)], schemas.CATALOG)
    assert_rows(
        flatten_stations(catalogs_df).drop("fetched_at"), [('a"b', 25.0, 60.5, None)]
    )
    assert_rows(find_catalog_rejects(catalogs_df), [])
    profile_df = profile_payloads(
        {
            "readings": make_messages_df(
                frame, ['{"a":{"k":1,"k":2},"b":1,"c":"1","d":"{"}']
            )
        }
    )
    assert_rows(
        profile_df.select("field", "json_type"),
        [("a", "object"), ("b", "number"), ("c", "string"), ("d", "string")],
    )


@pytest.mark.parametrize("name", ["17.json", "poll.json"])
def test_snapshot_id_is_same_for_empty_and_non_empty_files(spark, tmp_path, name):
    ids = set()
    for root, body in (("full", "{}"), ("empty", "")):
        drop(tmp_path / root / "north" / name, body)
        ids |= set(
            to_sorted_tuples(
                DocumentFiles(str(tmp_path / root))
                .read(spark, schemas.SNAPSHOT)
                .select("snapshot_id", "feed")
            )
        )
    assert len(ids) == 1

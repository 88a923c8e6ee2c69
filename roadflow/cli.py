"""Command-line interface: ``python -m roadflow COMMAND ...``, with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.congestion import DEFAULT_RULE, CongestionRule
from roadflow.functions.times import LOCAL_ZONE
from roadflow.jobs import file_merge, learning, readings, retention, serving, windows
from roadflow.operators.maps import to_map_lines
from roadflow.operators.window_store import deduplicate_windows
from roadflow.operators.windows import DEFAULT_SETTINGS, WindowSettings
from roadflow.plans import all_queries
from roadflow.schemas import STORED_WINDOW
from roadflow.session import build_session, new_scratch_path, temporary_scratch
from roadflow.sources.archive import read_readings, stream_readings
from roadflow.sources.files import stream_parquet
from roadflow.sources.locations import documents_at, with_limits, store_at, topic_at
from roadflow.sources.stores import Store
from roadflow.sources.topics import FolderTopic
from roadflow.streaming import alerts, consumers, current, forecasts, ingest, totals
from roadflow.streaming.application import Deployment, run_application
from roadflow.streaming.catch_up import catch_up as work_off_backlog
from roadflow.streaming.readings import (
    enrich_readings_with_location,
    deduplicate_measurements,
)
from roadflow.streaming.refreshing import start_live_table_refresh
from roadflow.streaming.replay import replay_congestion
from roadflow.streaming.runs import FEED_INTERVAL, Run, await_queries

Args = argparse.Namespace


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ValueError("a setting is KEY=VALUE")
    return key, value


def _positions_at(location: str) -> Store | current.CurrentStations:
    path = location.removeprefix("current:")
    return store_at(location) if path == location else current.CurrentStations(path)


def _start_offset_option(default: str) -> dict:
    return {
        "choices": ["earliest", "latest"],
        "default": default,
        "help": "where a new run begins (default: %(default)s)",
    }


_TOPIC_ARG = {"type": topic_at, "help": "a folder, or kafka://HOST:PORT/TOPIC"}
_STORE_ARG = {
    "type": store_at,
    "help": "a folder, or mongodb://HOST/DATABASE.COLLECTION",
}
_DOCUMENTS_ARG = {
    "type": documents_at,
    "help": "a Parquet table of responses, or raw:FOLDER with one response per file",
}
_FOLDER_ARG = {"help": "a folder"}

# Argument definitions that commands reference by key. Related options are grouped together.
_ARGUMENTS = {
    "polls": {"polls": _DOCUMENTS_ARG},
    "catalogs": {"catalogs": _DOCUMENTS_ARG},
    "readings_topic": {"readings_topic": _TOPIC_ARG},
    "stations_topic": {"stations_topic": _TOPIC_ARG},
    "window_store": {"window_store": _STORE_ARG},
    "station_store": {"station_store": _STORE_ARG},
    "positions": {
        "positions": {
            "type": _positions_at,
            "help": "a station store, or current:FOLDER of track-stations",
        }
    },
    "window_folder": {"window_folder": {"help": "a window store in a folder"}},
    "readings": {
        "readings": {"help": "a table of readings, or the folder of archive-readings"}
    },
    "table": {"table": _FOLDER_ARG},
    "quarantine": {"quarantine": _FOLDER_ARG},
    "model": {"model": _FOLDER_ARG},
    "log": {"log": _FOLDER_ARG},
    "summaries": {"summaries": _FOLDER_ARG},
    "ledger": {"--ledger": {"help": "a folder that gets one row per response"}},
    "keep": {
        "--keep-days": {
            "type": int,
            "required": True,
            "help": "whole days to keep before the newest one",
        }
    },
    "file_size": {
        "--rows-per-file": {
            "type": int,
            "default": file_merge.ROWS_PER_FILE,
            "help": "(default: %(default)s)",
        }
    },
    "horizon": {
        "--horizon": {
            "type": int,
            "help": "seconds after which rows are final (default: never)",
        }
    },
    "backlog": {
        "--checkpoint": {
            "required": True,
            "help": "the folder that keeps the job's progress",
        },
        "--batch-size": {"type": int, "required": True, "help": "messages per batch"},
        "--partitions": {
            "type": int,
            "help": "shuffle and state partitions (default: the session's)",
        },
    },
    "session": {
        "--packages": {
            "help": "connectors to load, as Maven coordinates separated by commas"
        },
        "--conf": {
            "type": _setting,
            "action": "append",
            "default": [],
            "metavar": "KEY=VALUE",
            "help": "a Spark setting",
        },
    },
    "reading": {
        "--tasks": {
            "type": int,
            "help": "tasks over which to spread a topic or the responses",
        },
        "--max-files-per-batch": {
            "type": int,
            "help": "of a folder (default: 8 GiB of responses; all of a topic)",
        },
        "--max-messages-per-batch": {
            "type": int,
            "help": "of a Kafka topic (default: all that wait)",
        },
    },
    "stream": {
        "--checkpoint": {
            "required": True,
            "help": "the folder that keeps the job's progress",
        },
        "--backlog": {
            "action": "store_true",
            "help": "process what has arrived, then stop",
        },
        "--interval": {
            "default": FEED_INTERVAL,
            "help": "time between batches (default: '%(default)s')",
        },
        "--partitions": {
            "type": int,
            "help": "shuffle and state partitions (default: the session's)",
        },
    },
    "from_latest": {"--start": _start_offset_option("latest")},
    "from_earliest": {"--start": _start_offset_option("earliest")},
    "both_starts": {
        "--readings-start": _start_offset_option("earliest"),
        "--stations-start": _start_offset_option("earliest"),
    },
    "settings": {
        "--length": {
            "type": int,
            "default": DEFAULT_SETTINGS.length,
            "help": "seconds per window",
        },
        "--slide": {
            "type": int,
            "default": DEFAULT_SETTINGS.slide,
            "help": "seconds between window starts",
        },
        "--lateness": {
            "type": int,
            "default": DEFAULT_SETTINGS.lateness,
            "help": "seconds that a stream waits",
        },
        "--max-clock-lead": {
            "type": int,
            "help": "seconds ahead of its arrival from which a stream ignores a reading",
        },
        "--speed-limits": {
            "type": float,
            "nargs": 3,
            "default": DEFAULT_RULE.speed_limits,
            "metavar": "KMH",
        },
        "--count-limits": {
            "type": int,
            "nargs": 3,
            "default": DEFAULT_RULE.count_limits,
            "metavar": "N",
        },
    },
    "batches": {
        "--batch-seconds": {
            "type": int,
            "default": 900,
            "help": "arrival time per batch (default: 900)",
        }
    },
    "until": {
        "--until": {
            "type": _instant,
            "help": "the cutoff, in UTC unless it has an offset (default: everything)",
        }
    },
    "clock": {
        "--now": {
            "type": _instant,
            "help": "in UTC unless it has an offset (default: the clock)",
        },
        "--every": {
            "type": int,
            "metavar": "SECONDS",
            "help": "keep refreshing, such as every 300 seconds",
        },
    },
    "time": {
        "--start": {"help": "a time such as 2024-10-24T08:07 (default: now)"},
        "--zone": {
            "default": LOCAL_ZONE,
            "help": "the zone of a time without an offset (default: %(default)s)",
        },
    },
    "query": {
        "name": {"choices": all_queries(), "metavar": "name"},
        "dataset": _FOLDER_ARG,
    },
    "output": {
        "--output": {
            "help": "a new folder for the whole result (default: print its first rows)"
        }
    },
}

_SOURCES = ("polls", "catalogs", "readings_topic", "stations_topic")

Command = Callable[[SparkSession, Args], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*argument_groups: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given ``_ARGUMENTS`` groups."""

    def register(handler: Command) -> Command:
        reads_source = not set(argument_groups).isdisjoint(_SOURCES)
        _COMMANDS[handler] = [*argument_groups, *["reading"] * reads_source, "session"]
        return handler

    return register


def _run(args: Args) -> Run:
    return Run(args.checkpoint, args.backlog, args.interval, args.partitions)


def _build_window_settings(args: Args) -> WindowSettings:
    rule = CongestionRule(tuple(args.speed_limits), tuple(args.count_limits))
    return WindowSettings(
        args.length, args.slide, args.lateness, rule, args.max_clock_lead
    )


def _write_or_show(df: DataFrame, output_path: str | None, file_format: str) -> None:
    if output_path:
        df.write.format(file_format).save(output_path)
    else:
        df.show(truncate=False)


@command(
    "polls",
    "catalogs",
    "readings_topic",
    "stations_topic",
    "window_store",
    "station_store",
    "quarantine",
    "ledger",
    "stream",
    "both_starts",
    "settings",
)
def run(spark: SparkSession, args: Args) -> None:
    """Run the whole application: both ingestion streams and both consumers."""
    deployment = Deployment(
        args.readings_topic,
        args.stations_topic,
        args.window_store,
        args.station_store,
        args.quarantine,
        args.ledger,
    )
    run_application(
        spark,
        args.polls,
        args.catalogs,
        deployment,
        _run(args),
        args.readings_start,
        args.stations_start,
        _build_window_settings(args),
    )


@command("polls", "readings_topic", "quarantine", "ledger", "stream")
def ingest_polls(spark: SparkSession, args: Args) -> None:
    """Publish one message per sensor for each incoming poll."""
    topic = args.readings_topic
    await_queries(
        ingest.ingest(
            spark,
            ingest.POLLS,
            args.polls,
            topic,
            args.quarantine,
            _run(args),
            args.ledger,
        )
    )


@command("catalogs", "stations_topic", "quarantine", "ledger", "stream")
def follow_catalogs(spark: SparkSession, args: Args) -> None:
    """Publish one message per station for each incoming catalog."""
    topic = args.stations_topic
    await_queries(
        ingest.ingest(
            spark,
            ingest.CATALOGS,
            args.catalogs,
            topic,
            args.quarantine,
            _run(args),
            args.ledger,
        )
    )


@command("catalogs", "stations_topic", "quarantine")
def ingest_catalogs(spark: SparkSession, args: Args) -> None:
    """Publish one message per station from the saved catalogs."""
    readings.publish_catalogs(
        spark, args.catalogs, args.stations_topic, args.quarantine
    )


@command("readings_topic", "window_store", "stream", "from_latest", "settings")
def store_congestion(spark: SparkSession, args: Args) -> None:
    """Append closed congestion windows to the window store."""
    await_queries(
        consumers.store_congestion(
            spark,
            args.readings_topic,
            args.window_store,
            _run(args),
            args.start,
            _build_window_settings(args),
        )
    )


@command("readings_topic", "window_store", "log", "backlog", "settings")
def catch_up(spark: SparkSession, args: Args) -> None:
    """Process a topic's backlog in batches of a given size, log each batch, and stop."""
    run_config = Run(args.checkpoint, partitions=args.partitions)
    work_off_backlog(
        spark,
        args.readings_topic,
        args.window_store,
        args.log,
        run_config,
        args.batch_size,
        _build_window_settings(args),
    )


@command("readings_topic", "window_store", "batches", "settings")
def replay(spark: SparkSession, args: Args) -> None:
    """Replay a topic's history with the given settings and store the windows a live run would have produced."""
    messages_df = args.readings_topic.read(spark)
    run_config = Run(new_scratch_path(spark))
    replay_congestion(
        messages_df,
        args.window_store,
        run_config,
        args.batch_seconds,
        _build_window_settings(args),
    )


@command("stations_topic", "station_store", "stream", "from_earliest")
def store_stations(spark: SparkSession, args: Args) -> None:
    """Append station records to the station store."""
    await_queries(
        consumers.store_stations(
            spark, args.stations_topic, args.station_store, _run(args), args.start
        )
    )


@command("readings_topic", "table", "stream", "from_earliest")
def archive_readings(spark: SparkSession, args: Args) -> None:
    """Append decoded readings to a history table."""
    await_queries(
        consumers.archive_readings(
            spark, args.readings_topic, args.table, _run(args), args.start
        )
    )


@command("readings_topic", "table", "stream", "from_latest")
def subscribe(spark: SparkSession, args: Args) -> None:
    """Append readings from a folder topic to a table, each with its id and its index within the poll."""
    if not isinstance(args.readings_topic, FolderTopic):
        raise ValueError(
            "only a folder topic knows the polls that its readings came from"
        )
    await_queries(
        consumers.deliver_readings(
            spark, args.readings_topic, args.table, _run(args), args.start
        )
    )


@command("readings_topic", "table", "stream", "from_latest", "settings", "horizon")
def provisional_windows(spark: SparkSession, args: Args) -> None:
    """Maintain a table of all windows, including those still open."""
    topic = args.readings_topic
    settings = _build_window_settings(args)
    await_queries(
        totals.publish_provisional_windows(
            spark, topic, args.table, _run(args), args.start, settings, args.horizon
        )
    )


@command("readings_topic", "table", "stream", "from_earliest", "horizon")
def monitor_feed(spark: SparkSession, args: Args) -> None:
    """Maintain per-minute counts of messages, malformed payloads and stale readings."""
    await_queries(
        totals.monitor_feed(
            spark, args.readings_topic, args.table, _run(args), args.start, args.horizon
        )
    )


@command("readings_topic", "positions", "table", "stream", "from_latest", "settings")
def track_markers(spark: SparkSession, args: Args) -> None:
    """Track each station's latest closed window, position and colour."""
    topic = args.readings_topic
    settings = _build_window_settings(args)
    await_queries(
        current.track_live_map(
            spark, topic, args.positions, args.table, _run(args), args.start, settings
        )
    )


@command("station_store", "stations_topic", "table", "stream")
def track_stations(spark: SparkSession, args: Args) -> None:
    """Track each station's current position, seeded from the station store."""
    current.seed_current_stations(spark, args.station_store, args.table)
    await_queries(
        current.track_stations(spark, args.stations_topic, args.table, _run(args))
    )


@command("readings", "table", "stream")
def track_sensors(spark: SparkSession, args: Args) -> None:
    """Track the latest valid speed of each sensor."""
    await_queries(
        current.track_sensor_values(
            stream_readings(spark, args.readings), args.table, _run(args)
        )
    )


@command("readings", "table", "stream")
def drop_copies(spark: SparkSession, args: Args) -> None:
    """Deduplicate speed measurements and append them to a table."""
    await_queries(
        deduplicate_measurements(
            stream_readings(spark, args.readings), args.table, _run(args)
        )
    )


@command("readings_topic", "stations_topic", "table", "stream")
def locate(spark: SparkSession, args: Args) -> None:
    """Append each speed reading, enriched with its station's latest published position."""
    await_queries(
        enrich_readings_with_location(
            spark, args.readings_topic, args.stations_topic, args.table, _run(args)
        )
    )


@command("window_folder", "table", "stream")
def alert_jams(spark: SparkSession, args: Args) -> None:
    """Append an alert whenever a station's jam begins or clears."""
    await_queries(
        alerts.write_jam_alerts(
            stream_parquet(spark, args.window_folder, STORED_WINDOW),
            args.table,
            _run(args),
        )
    )


@command("readings", "table", "stream")
def alert_silences(spark: SparkSession, args: Args) -> None:
    """Append an alert whenever a station has sent no valid speed for three minutes."""
    await_queries(
        alerts.write_silence_alerts(
            stream_readings(spark, args.readings), args.table, _run(args)
        )
    )


@command("window_store", "model")
def train(spark: SparkSession, args: Args) -> None:
    """Train the speed model on the window store."""
    learning.train_and_save_speed_model(
        deduplicate_windows(args.window_store.windows(spark)), args.model
    )


@command("readings_topic", "model", "table", "stream", "from_latest")
def forecast(spark: SparkSession, args: Args) -> None:
    """Append each closed window with its speed forecast."""
    model_path = learning.speed_model_path(args.model)
    await_queries(
        forecasts.forecast_closed_windows(
            spark, args.readings_topic, model_path, args.table, _run(args), args.start
        )
    )


@command("readings", "table", "quarantine")
def clean(spark: SparkSession, args: Args) -> None:
    """Write valid speed readings to a table and quarantine the rest."""
    readings.clean_readings(
        read_readings(spark, args.readings), args.table, args.quarantine
    )


@command("readings", "readings_topic")
def republish(spark: SparkSession, args: Args) -> None:
    """Republish archived readings to a topic."""
    readings.republish_readings(
        read_readings(spark, args.readings), args.readings_topic
    )


@command("readings", "table", "settings")
def backfill(spark: SparkSession, args: Args) -> None:
    """Backfill windows from all readings, overwriting the affected date partitions."""
    windows.backfill(
        read_readings(spark, args.readings), args.table, _build_window_settings(args)
    )


@command("readings", "table", "until", "settings")
def refresh(spark: SparkSession, args: Args) -> None:
    """Incrementally update a windows table with readings received since the last refresh."""
    windows.refresh(
        read_readings(spark, args.readings),
        args.table,
        args.until,
        _build_window_settings(args),
    )


@command("window_store", "table")
def compact(spark: SparkSession, args: Args) -> None:
    """Write a deduplicated copy of the window store to another table."""
    windows.compact(args.window_store.windows(spark), args.table)


@command("window_folder", "file_size")
def merge_files(spark: SparkSession, args: Args) -> None:
    """Compact small files in the window store's closed date partitions, preserving every row."""
    file_merge.compact_closed_partitions(spark, args.window_folder, args.rows_per_file)


@command("window_store", "table", "summaries", "keep")
def retain(spark: SparkSession, args: Args) -> None:
    """Load the window store into a table of recent days, and roll up older days into hourly summaries."""
    retention.load_windows(args.window_store.windows(spark), args.table, args.summaries)
    retention.expire_windows(spark, args.table, args.summaries, args.keep_days)


@command("window_store", "station_store", "time", "output")
def lookup(spark: SparkSession, args: Args) -> None:
    """Output the windows around a given time, with station positions, as JSON Lines."""
    _write_or_show(
        to_map_lines(
            serving.look_up_windows(
                spark, args.window_store, args.station_store, args.start, args.zone
            )
        ),
        args.output,
        "text",
    )


@command("window_store", "station_store", "table", "clock")
def live_map(spark: SparkSession, args: Args) -> None:
    """Overwrite the live table with the lookup result for the current time."""
    if args.every:
        await_queries(
            start_live_table_refresh(
                spark,
                args.window_store,
                args.station_store,
                args.table,
                args.every,
                args.now,
            )
        )
    else:
        serving.refresh_live_table(
            spark, args.window_store, args.station_store, args.table, args.now
        )


@command("window_store", "station_store", "table")
def export(spark: SparkSession, args: Args) -> None:
    """Export all windows with their positions as JSON Lines, overwriting any previous export."""
    serving.export_json_lines(spark, args.window_store, args.station_store, args.table)


@command("query", "output")
def query(spark: SparkSession, args: Args) -> None:
    """Run a named query over a dataset folder. Its help lists the queries."""
    _write_or_show(
        all_queries()[args.name](spark, args.dataset), args.output, "parquet"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="roadflow", description="Road-traffic congestion analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, argument_groups in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        for group in argument_groups:
            for name, options in _ARGUMENTS[group].items():
                subparser.add_argument(name, **options)
    query_summaries = (
        f"  {name}\n      {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_summaries])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, by default in a new session with the recommended settings."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadflow").setLevel(logging.INFO)
    for name in set(_SOURCES) & set(vars(args)):
        limits = {
            limit: vars(args)[limit]
            for limit in ("tasks", "max_files_per_batch", "max_messages_per_batch")
        }
        setattr(args, name, with_limits(getattr(args, name), **limits))
    settings = dict(args.conf) | (
        {"spark.jars.packages": args.packages} if args.packages else {}
    )
    spark = spark or build_session(settings=settings)
    with temporary_scratch(spark):
        args.command(spark, args)

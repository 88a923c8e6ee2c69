"""The end-to-end pipeline: ingest saved responses into both topics and consume them into both stores."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from roadflow.operators.windows import DEFAULT_SETTINGS, WindowSettings
from roadflow.sources.documents import Documents
from roadflow.sources.stores import FolderStore, Store
from roadflow.sources.topics import FolderTopic, StartPosition, Topic
from roadflow.streaming.consumers import store_congestion, store_stations
from roadflow.streaming.ingest import CATALOGS, POLLS, ingest
from roadflow.streaming.runs import Run, await_queries


@dataclass(frozen=True)
class Deployment:
    """Locations of the application's topics, stores and quarantine. File and service backends may be mixed."""

    readings_topic: Topic
    stations_topic: Topic
    window_store: Store
    station_store: Store
    quarantine: str
    ledger: str | None = None

    @classmethod
    def in_folder(cls, base_path: str) -> "Deployment":
        """Create a file-based deployment under ``base_path``."""
        return cls(
            FolderTopic(f"{base_path}/topics/readings"),
            FolderTopic(f"{base_path}/topics/stations"),
            FolderStore(f"{base_path}/stores/windows"),
            FolderStore(f"{base_path}/stores/stations"),
            f"{base_path}/quarantine",
        )


def run_application(
    spark: SparkSession,
    snapshots: Documents,
    catalogs: Documents,
    deployment: Deployment,
    run: Run,
    readings_start: StartPosition = "earliest",
    stations_start: StartPosition = "earliest",
    settings: WindowSettings = DEFAULT_SETTINGS,
) -> None:
    """Run both ingestion queries and both consumers until the backlog is processed or a query fails.

    Each query has its own checkpoint under the run's checkpoint, so a restart resumes all of them.
    """
    readings_topic = deployment.readings_topic
    stations_topic = deployment.stations_topic
    ingest_specs = (POLLS, "snapshots", snapshots, readings_topic), (
        CATALOGS,
        "catalogs",
        catalogs,
        stations_topic,
    )
    window_store = deployment.window_store
    station_store = deployment.station_store
    queries = []
    try:
        for kind, name, source, topic in ingest_specs:
            quarantine_path = f"{deployment.quarantine}/{name}"
            queries.append(
                ingest(
                    spark,
                    kind,
                    source,
                    topic,
                    quarantine_path,
                    run.part(name),
                    deployment.ledger,
                )
            )
        if run.backlog:
            # Finish ingestion first: a consumer's backlog covers only the messages available when it starts.
            await_queries(*queries)
        queries.append(
            store_congestion(
                spark,
                readings_topic,
                window_store,
                run.part("windows"),
                readings_start,
                settings,
            )
        )
        queries.append(
            store_stations(
                spark,
                stations_topic,
                station_store,
                run.part("stations"),
                stations_start,
            )
        )
        await_queries(*queries)
    finally:
        for query in queries:
            query.stop()

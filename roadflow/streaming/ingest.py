"""Streaming ingestion of saved feed responses into the two topics.

Each batch of responses is parsed once and materialized in the shared scratch directory. Writes to the topic,
quarantine and ledger are keyed by batch name, so file-based outputs are idempotent across restarts.

Messages are published in a deterministic order: by batch, then by response time and ID, then by position
within the response. Message IDs increase in that order, with gaps, and depend only on the responses,
so the same batches always produce the same IDs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import period_index
from roadflow.operators import documents
from roadflow.operators.records import encode_records
from roadflow.operators.sequences import running_sum
from roadflow.schemas import (
    CATALOG,
    LEDGER,
    POLL_POSITION,
    READING,
    SNAPSHOT,
    STATION,
    column_names,
)
from roadflow.session import fits_broadcast, stash, temporary_scratch
from roadflow.sources.documents import Documents
from roadflow.sources.files import write_batch_idempotent
from roadflow.sources.topics import Topic
from roadflow.streaming.runs import Run


@dataclass(frozen=True)
class ResponseKind:
    """Rules for parsing one response type into items and converting those to records, messages and rejects.

    An item needs at most ``ids_needed`` IDs. ``messages`` receives records tagged with their item's ``first_id``.
    """

    name: str
    schema: str
    items: Callable[[DataFrame], DataFrame]
    records: Callable[..., DataFrame]
    rejects: Callable[..., DataFrame]
    ids_needed: Callable[[], Column]
    messages: Callable[[DataFrame], DataFrame]

    @property
    def id_name(self) -> str:
        """The name of the response ID column."""
        return column_names(self.schema)[0]

    def parse(self, responses: DataFrame) -> DataFrame:
        """Materialize parsed items in the scratch directory. Storing ``ids_needed`` avoids reading records to assign IDs."""
        return stash(
            self.items(responses).withColumn(
                "ids_needed", zeroifnull(self.ids_needed())
            )
        )


POLLS = ResponseKind(
    "poll",
    SNAPSHOT,
    documents.poll_items,
    documents.readings_of,
    documents.poll_rejects_of,
    lambda: array_size("sensors"),
    lambda readings: encode_records(
        readings,
        READING,
        col("fetched_at"),
        col("first_id") + col("sensor_index"),
        column_names(POLL_POSITION),
    ),
)
CATALOGS = ResponseKind(
    "catalog",
    CATALOG,
    documents.catalog_items,
    documents.stations_of,
    documents.catalog_rejects_of,
    lambda: lit(1),
    lambda stations: encode_records(
        stations, STATION, col("fetched_at"), col("first_id")
    ),
)


def publish_items(
    kind: ResponseKind, items: DataFrame, topic: Topic, batch_name: str | None = None
) -> None:
    """Assign message IDs to parsed records, starting at the topic's next ID, and publish them.

    Every item in a response reserves as many IDs as its largest item needs. This requires sorting only one
    row per response, and never the messages themselves.
    """
    order_columns = ["fetched_at", kind.id_name, "origin"]
    stride = F.max("ids_needed").cast("bigint")

    def count_required_ids(rows: DataFrame) -> DataFrame:
        by_response = rows.filter(isnotnull("position")).groupBy(*order_columns)
        return by_response.agg(
            stride.alias("stride"), ((F.max("position") + 1) * stride).alias("ids")
        )

    if fits_broadcast(items):
        id_ranges = count_required_ids(items.coalesce(1)).withColumn(
            "end", F.sum("ids").over(Window.orderBy(*order_columns))
        )
    else:
        # Materializing the ID ranges gives Spark their size, so it can join them without shuffling the items.
        second_bucket = struct(period_index("fetched_at", 1))
        id_ranges = stash(
            running_sum(
                count_required_ids(items),
                [],
                second_bucket,
                order_columns,
                col("ids"),
                "end",
            )
        )
    first_id = expr("end - ids + position * stride") + topic.next_id(items.sparkSession)
    items_with_ids = items.join(
        id_ranges.drop("fetched_at", kind.id_name), "origin"
    ).withColumn("first_id", first_id)
    topic.publish(kind.messages(kind.records(items_with_ids, "first_id")), batch_name)


def ingest(
    spark: SparkSession,
    kind: ResponseKind,
    source: Documents,
    topic: Topic,
    quarantine_path: str,
    run: Run,
    ledger_path: str | None = None,
) -> StreamingQuery:
    """Publish one message per sensor in each poll or station in each catalog, and quarantine unparseable input.

    If ``ledger_path`` is set, one ``LEDGER`` row per response is written there. Both response kinds may share it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = run.batch_name(spark, batch_id)
        responses = source.completed(batch, run.checkpoint, batch_id)
        with temporary_scratch(spark):
            items = kind.parse(
                responses.withColumn("size_bytes", zeroifnull(octet_length("body")))
            )
            publish_items(kind, items, topic, batch_name)
            write_batch_idempotent(
                kind.rejects(items).hint("rebalance"), quarantine_path, batch_name
            )
            if ledger_path:
                write_batch_idempotent(
                    _ledger_rows(kind, items), ledger_path, batch_name
                )

    return run.for_each_batch(source.follow(spark, kind.schema), process_batch)


def _ledger_rows(kind: ResponseKind, items: DataFrame) -> DataFrame:
    outcome = (
        when(col("size_bytes") == 0, "empty")
        .when(isnull("document_fault"), "read")
        .otherwise("unreadable")
    )
    rows = items.filter(zeroifnull("position") == 0).withColumns(
        {"kind": lit(kind.name), "document_id": col(kind.id_name), "outcome": outcome}
    )
    for count_column, extract in (
        ("published", kind.records),
        ("rejected", kind.rejects),
    ):
        rows = rows.join(
            extract(items, "origin")
            .groupBy("origin")
            .agg(count("*").alias(count_column)),
            "origin",
            "left",
        )
    return rows.fillna(0, ["published", "rejected"]).select(*column_names(LEDGER))

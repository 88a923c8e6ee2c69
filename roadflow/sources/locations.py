"""Resolve location strings, such as command-line arguments, to topics, stores and document sources."""

from dataclasses import fields, replace
from urllib.parse import urlsplit

from roadflow.sources.documents import DocumentFiles, Documents, DocumentTable
from roadflow.sources.stores import FolderStore, MongoStore, Store
from roadflow.sources.topics import FolderTopic, KafkaTopic, Topic


def topic_at(location: str) -> Topic:
    """Return the topic for ``kafka://HOST:PORT[,HOST:PORT...]/TOPIC`` or a Parquet directory."""
    parts = urlsplit(location)
    if parts.scheme != "kafka":
        return FolderTopic(location)
    topic_name = parts.path.strip("/")
    if not parts.netloc or not topic_name:
        raise ValueError("a Kafka location needs servers and a topic")
    return KafkaTopic(parts.netloc, topic_name)


def store_at(location: str) -> Store:
    """Return the store for ``mongodb://HOST/DATABASE.COLLECTION[?OPTIONS]`` or a Parquet directory."""
    parts = urlsplit(location)
    if parts.scheme not in ("mongodb", "mongodb+srv"):
        return FolderStore(location)
    database, _, collection = parts.path.strip("/").partition(".")
    if not database or not collection:
        raise ValueError("a MongoDB location needs a database and a collection")
    return MongoStore(
        parts._replace(path=f"/{database}").geturl(), database, collection
    )


def documents_at(location: str) -> Documents:
    """Return the document source for ``raw:FOLDER`` (one response per file) or a Parquet table of responses."""
    return (
        DocumentFiles(location.removeprefix("raw:"))
        if location.startswith("raw:")
        else DocumentTable(location)
    )


def with_limits[Source: Topic | Documents](
    source: Source, **limits: int | None
) -> Source:
    """Copy a source, setting ``tasks``, ``max_files_per_batch`` and ``max_messages_per_batch`` where supported."""
    field_names = {field.name for field in fields(source)}
    return replace(
        source,
        **{
            name: value
            for name, value in limits.items()
            if name in field_names and value
        },
    )

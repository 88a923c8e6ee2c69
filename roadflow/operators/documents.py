"""Flatten saved feed responses into readings, stations and rejected records.

Documents are parsed one level at a time, so a malformed element does not invalidate its siblings. Values
keep their original JSON type, and if an object has duplicate keys, the last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from roadflow.functions.payloads import (
    END_SENTINEL,
    STRICT_JSON_OPTIONS,
    STRING_TAG,
    extract_array_elements,
    evaluate_once,
    is_object,
    parse_json_identifier,
    json_integer,
    json_number,
    is_missing_field,
    tag_json_strings,
    parse_tagged_array,
    parse_tagged_object,
)
from roadflow.operators.records import with_parsed_object
from roadflow.schemas import POLL_POSITION, READING, STATION, column_names

# Maps each sensor-level reading column to its source field name and type in the feed.
SENSOR_FIELDS = {
    "event_time": ("measuredTime", "string"),
    "entry_id": ("id", "bigint"),
    "station_id_sensor_value": ("stationId", "bigint"),
    "sensor_name": ("name", "string"),
    "sensor_short_name": ("shortName", "string"),
    "unit": ("unit", "string"),
    "value": ("value", "double"),
}
_NUMBER_READERS = {"bigint": json_integer, "double": json_number}


def with_parsed_document(documents: DataFrame, field: str) -> DataFrame:
    """Parse each body, adding an ``is_complete`` JSON flag and the ``elements`` of array ``field``, if present."""
    document = col("document")
    parsed = with_parsed_object(
        documents, col("body"), f"{field} array<string>", "document"
    )
    elements = evaluate_once(
        extract_array_elements(col("body"), field, document[field])
    )
    return parsed.select(
        *documents.columns,
        document.isNotNull().alias("is_complete"),
        elements.alias("elements"),
    )


def _explode_top_level_items(documents: DataFrame, field: str) -> DataFrame:
    """Explode array ``field`` of each body into one row per element, with its ``position`` and ``text``.

    A document with no elements yields one row with a null position. If the document is invalid, that row
    has a ``document_fault`` and the raw body as ``text``.
    """
    passthrough_cols = [column for column in documents.columns if column != "body"]
    body = col("body")
    has_array = isnotnull("elements")
    fault = when(~col("is_complete"), "body is no complete JSON object").when(
        ~has_array & ~is_missing_field(body, field), f"{field} is no array"
    )
    # Drop the body before the explode to avoid copying it for every element.
    return (
        with_parsed_document(documents, field)
        .select(
            *passthrough_cols,
            fault.alias("document_fault"),
            has_array.alias("has_array"),
            when(~has_array, body).alias("bare_body"),
            "elements",
        )
        .select("*", posexplode_outer("elements").alias("position", "element"))
        .select(
            *passthrough_cols,
            "document_fault",
            "has_array",
            "position",
            coalesce("element", "bare_body").alias("text"),
        )
    )


def poll_items(snapshots: DataFrame) -> DataFrame:
    """Parse polls into one row per station, the shared input for extracting readings and rejects.

    The ``sensors`` array preserves source positions, with null for non-object elements. Most stations are parsed
    in a single pass with the declared schema. Those that do not match it are flagged ``suspect``, are reparsed
    using their actual JSON types, and retain their raw ``text`` and ``sensor_texts``.
    """
    text = col("text")
    station = col("station")
    suspect = col("suspect")
    sensor_schema = ", ".join(" ".join(field) for field in SENSOR_FIELDS.values())
    station_schema = (
        f"id bigint, sensorValues array<struct<{sensor_schema}>>, {END_SENTINEL} string"
    )
    parsed = from_json(
        text,
        station_schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": END_SENTINEL},
    )
    schema_mismatch = (
        station.sensorValues.isNull()
        | station[END_SENTINEL].isNotNull()
        | exists(station.sensorValues, isnull)
    )
    needs_reparse = suspect & station.isNotNull()
    sensor_texts = extract_array_elements(
        text,
        "sensorValues",
        from_json(text, "sensorValues array<string>", STRICT_JSON_OPTIONS).sensorValues,
    )
    station_id = when(
        needs_reparse,
        json_integer(parse_tagged_object(tag_json_strings(text), "id").id),
    ).otherwise(station.id)
    sensors = when(needs_reparse, _parse_sensors(col("sensor_texts"))).otherwise(
        station.sensorValues
    )
    return (
        _explode_top_level_items(snapshots, "stations")
        .select(
            "*",
            evaluate_once(when(isnotnull("position") & is_object(text), parsed)).alias(
                "station"
            ),
        )
        .withColumn("suspect", schema_mismatch)
        .select(
            "*", evaluate_once(when(needs_reparse, sensor_texts)).alias("sensor_texts")
        )
        .select(
            "*",
            inline(
                array(struct(station_id.alias("station_id"), sensors.alias("sensors")))
            ),
        )
        .withColumn("text", when(suspect, text))
        .drop("station")
    )


def _parse_sensors(sensor_texts: Column) -> Column:
    """Parse sensors of any shape, reading text fields as is and type-checking numbers via ``tag_json_strings``."""
    objects = transform(sensor_texts, lambda text: when(is_object(text), text))
    sensors_json = concat(lit("["), array_join(objects, ",", "null"), lit("]"))

    def parse_as_strings(json_array: Column, prefix: str) -> Column:
        fields = ", ".join(
            f"{prefix}{name} string" for name, _ in SENSOR_FIELDS.values()
        )
        return from_json(json_array, f"array<struct<{fields}>>", STRICT_JSON_OPTIONS)

    def build_sensor(raw: Column, tagged: Column) -> Column:
        fields = (
            (
                _NUMBER_READERS[dtype](tagged[STRING_TAG + name])
                if dtype in _NUMBER_READERS
                else raw[name]
            ).alias(name)
            for name, dtype in SENSOR_FIELDS.values()
        )
        return when(raw.isNotNull(), struct(*fields))

    return zip_with(
        parse_as_strings(sensors_json, ""),
        parse_as_strings(tag_json_strings(sensors_json), STRING_TAG),
        build_sensor,
    )


def readings_of(items: DataFrame, *carried: str) -> DataFrame:
    """Explode ``poll_items`` into one reading per sensor, with ``fetched_at``, position and ``carried`` columns."""
    return (
        items.withColumnRenamed("position", "station_index")
        .select("*", posexplode("sensors").alias("sensor_index", "sensor"))
        .filter(isnotnull("sensor"))
        .withColumns(
            {
                column: col(f"sensor.{name}")
                for column, (name, _) in SENSOR_FIELDS.items()
            }
        )
        .select(
            *column_names(READING), "fetched_at", *column_names(POLL_POSITION), *carried
        )
    )


def flatten_readings(snapshots: DataFrame) -> DataFrame:
    """Return one reading per poll, station and sensor, with the poll's ``fetched_at``.

    No cleaning is applied. Fields that are missing or have the wrong type are null.
    """
    return readings_of(poll_items(snapshots)).drop(*column_names(POLL_POSITION))


def find_snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Return every document, station and sensor that ``flatten_readings`` skips, with its JSON path."""
    return poll_rejects_of(poll_items(snapshots))


def poll_rejects_of(items: DataFrame, *carried: str) -> DataFrame:
    """Return the rejected records from ``poll_items``, passing through the ``carried`` columns."""
    text = col("text")
    is_station = isnotnull("position")
    no_sensors = isnull("sensor_texts")
    station_fault = when(is_station & ~is_object(text), "station is no object").when(
        is_station & no_sensors & ~is_missing_field(text, "sensorValues"),
        "sensorValues is no array",
    )
    sensor_fault = when(
        isnotnull("sensor_position") & ~is_object(col("sensor_text")),
        "sensor is no object",
    )
    level = (
        when(~is_station, "document")
        .when(isnull("sensor_position"), "station")
        .otherwise("sensor")
    )
    return (
        items.filter("suspect")
        .withColumns(
            {"station_fault": station_fault, "bare_text": when(no_sensors, text)}
        )
        .select(
            "*",
            posexplode_outer("sensor_texts").alias("sensor_position", "sensor_text"),
        )
        .select(
            "snapshot_id",
            _json_path(stations="position", sensorValues="sensor_position").alias(
                "path"
            ),
            level.alias("level"),
            "station_id",
            coalesce("document_fault", "station_fault", sensor_fault).alias("reason"),
            coalesce("sensor_text", "bare_text").alias("offending_text"),
            "fetched_at",
            *carried,
        )
        .filter(isnotnull("reason"))
    )


def _json_path(**positions: str) -> Column:
    segments = (
        concat(lit(f"{name}["), col(position).cast("string"), lit("]"))
        for name, position in positions.items()
    )
    return concat_ws(".", lit("$"), *segments)


def catalog_items(catalogs: DataFrame) -> DataFrame:
    """Parse catalogs into one row per feature, holding either a station or a rejection ``cause``.

    A feature that omits its geometry or coordinates is accepted with an unknown location and
    altitude 0. If either is explicitly null, or there are fewer than three coordinates, it is rejected.
    """
    text = col("text")
    feature = col("feature")
    coordinates = col("axes")
    is_feature = col("position").isNotNull()
    parsed_feature = parse_tagged_object(tag_json_strings(text), "id", "geometry")
    geometry = feature.geometry
    parsed_coordinates = parse_tagged_array(
        parse_tagged_object(geometry, "coordinates").coordinates
    )
    no_geometry = geometry.isNull() & is_missing_field(text, "geometry")
    no_location = no_geometry | (
        coordinates.isNull() & is_missing_field(geometry, f"{STRING_TAG}coordinates")
    )
    cause = (
        when(isnotnull("document_fault"), "document")
        .when(~is_feature, None)
        .when(feature.isNull(), "feature")
        .when(~no_geometry & ~is_object(geometry), "geometry")
        .when(~no_location & (zeroifnull(array_size(coordinates)) < 3), "coordinates")
    )
    return (
        _explode_top_level_items(catalogs, "features")
        .select(
            "*",
            evaluate_once(when(is_feature & is_object(text), parsed_feature)).alias(
                "feature"
            ),
        )
        .select(
            "*",
            evaluate_once(when(is_object(geometry), parsed_coordinates)).alias("axes"),
        )
        .withColumns(
            {
                "station_id": parse_json_identifier(feature.id),
                "longitude": json_number(get(coordinates, 0)),
                "latitude": json_number(get(coordinates, 1)),
                "altitude": when(no_location, 0.0).otherwise(
                    json_number(get(coordinates, 2))
                ),
                "cause": cause,
            }
        )
        .drop("feature", "axes")
    )


def stations_of(items: DataFrame, *carried: str) -> DataFrame:
    """Return the accepted stations from ``catalog_items``, with ``fetched_at`` and the ``carried`` columns."""
    accepted = items.filter(isnotnull("position") & isnull("cause"))
    return accepted.select(*column_names(STATION), "fetched_at", *carried)


def flatten_stations(catalogs: DataFrame) -> DataFrame:
    """Return one station per accepted feature of each catalog, with the catalog's ``fetched_at``."""
    return stations_of(catalog_items(catalogs))


def find_catalog_rejects(catalogs: DataFrame) -> DataFrame:
    """Return every document and feature that ``flatten_stations`` skips, with its JSON path."""
    return catalog_rejects_of(catalog_items(catalogs))


def catalog_rejects_of(items: DataFrame, *carried: str) -> DataFrame:
    """Return the rejected records from ``catalog_items``, passing through the ``carried`` columns."""
    return items.filter(isnotnull("cause")).select(
        "catalog_id",
        _json_path(features="position").alias("path"),
        "cause",
        "station_id",
        col("text").alias("offending_text"),
        "fetched_at",
        *carried,
    )

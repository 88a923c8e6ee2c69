"""Serialisation and deserialisation of topic messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    from_json,
    get,
    isnull,
    lit,
    struct,
    when,
)

from roadflow.functions.payloads import (
    END_SENTINEL,
    STRICT_JSON_OPTIONS,
    wrap_in_envelope,
    evaluate_once,
    finite_or_null,
    decode_payload,
    to_json_text,
)
from roadflow.schemas import column_names


def with_parsed_object(
    df: DataFrame, json_text: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_text`` into a struct column, which is null unless the text is a complete JSON object.

    Missing fields and fields of the wrong type become null without affecting the other fields.
    """
    envelope = col("_envelope")
    parsed = from_json(
        wrap_in_envelope(json_text),
        f"array<struct<{schema}, {END_SENTINEL} boolean>>",
        STRICT_JSON_OPTIONS,
    )
    is_complete = (array_size(envelope) == 2) & get(envelope, 1)[END_SENTINEL]
    with_envelope = df.select("*", evaluate_once(parsed).alias("_envelope"))
    return with_envelope.select(
        *df.columns,
        when(is_complete, get(envelope, 0).dropFields(END_SENTINEL)).alias(output_col),
    )


def encode_records(
    df: DataFrame,
    schema: str,
    published_at: Column,
    message_id: Column | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Serialise rows into messages keyed by station, with the schema's fields as a JSON object value.

    Nulls, NaN and infinite values are written as JSON null. ``message_id`` populates the column of
    the same name, and ``passthrough_cols`` are retained alongside the message columns.
    """
    dtypes = dict(df.dtypes)
    fields = [
        finite_or_null(col(name)).alias(name) if dtypes[name] == "double" else name
        for name in column_names(schema)
    ]
    return df.select(
        lit(message_id).cast("bigint").alias("message_id"),
        published_at.alias("published_at"),
        col("station_id").cast("string").cast("binary").alias("message_key"),
        to_json_text(struct(*fields)).cast("binary").alias("message_value"),
        *passthrough_cols,
    )


def decode_records(messages: DataFrame, schema: str) -> DataFrame:
    """Add the fields of each message's JSON value as columns. No message is dropped.

    Missing fields and fields of the wrong type become null. If the value is not a complete UTF-8
    JSON object, all fields are null and ``malformed`` is true.
    """
    parsed = with_parsed_object(
        messages, decode_payload(col("message_value")), schema, "_record"
    )
    return parsed.select(
        *messages.columns, "_record.*", isnull("_record").alias("malformed")
    )

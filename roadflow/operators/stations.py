"""Current and historical station positions.

Station records have a string ID, while readings have a numeric one. They match only if the string
is the number's canonical form: neither '07' nor '7 ' matches station 7.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from roadflow.functions.geo import has_valid_position, site
from roadflow.functions.times import HOUR, period_index
from roadflow.operators.documents import catalog_items
from roadflow.operators.sequences import (
    as_of_join,
    latest_per_key,
    running_sum,
    with_lag,
)
from roadflow.session import materialize


def with_text_id(df: DataFrame) -> DataFrame:
    """Cast a numeric ``station_id`` to string."""
    return df.withColumn("station_id", col("station_id").cast("string"))


def with_numeric_id(stations: DataFrame) -> DataFrame:
    """Cast ``station_id`` to bigint for cheaper joins, dropping records whose ID is not a canonical integer."""
    text_id = col("station_id")
    numeric_id = text_id.try_cast("bigint")
    return stations.filter(numeric_id.cast("string") == text_id).withColumn(
        "station_id", numeric_id
    )


def filter_valid_stations(stations: DataFrame) -> DataFrame:
    """Keep records with a non-null station ID and valid coordinates."""
    return stations.filter(isnotnull("station_id") & has_valid_position())


def with_sequence(stations: DataFrame) -> DataFrame:
    """Add ``sequence``, the tiebreaker for equal timestamps: ``message_id``, falling back to ``record_id``."""
    id_cols = [name for name in ("message_id", "record_id") if name in stations.columns]
    return stations.withColumn("sequence", coalesce(*id_cols))


def get_current_positions(stations: DataFrame) -> DataFrame:
    """Return each station's position from its latest valid record."""
    order_cols = ["record_id", "sequence", "longitude", "latitude"]
    latest = latest_per_key(
        with_sequence(filter_valid_stations(stations)), ["station_id"], order_cols
    )
    return latest.select("station_id", "longitude", "latitude", "altitude")


def get_current_sites(stations: DataFrame) -> DataFrame:
    """Return each station's current position as a ``site`` struct."""
    return get_current_positions(stations).select("station_id", site().alias("site"))


def with_position(
    df: DataFrame, stations: DataFrame, altitude: bool = False
) -> DataFrame:
    """Left join each row to its station's current position (null if unknown), preserving the row count."""
    position_cols = ["longitude", "latitude", *(["altitude"] if altitude else [])]
    joined = df.join(
        with_numeric_id(get_current_positions(stations)), "station_id", "left"
    )
    return joined.select(*df.columns, *position_cols)


def to_position_changes(
    stations: DataFrame, time_col: str, tiebreaker: str
) -> DataFrame:
    """Project valid station records to the schema expected by ``with_position_as_of``."""
    return with_numeric_id(filter_valid_stations(stations)).select(
        "station_id",
        "longitude",
        "latitude",
        col(time_col).alias("position_at"),
        col(tiebreaker).alias("sequence"),
    )


def with_position_as_of(
    df: DataFrame, changes: DataFrame, time_col: str, block_seconds: int
) -> DataFrame:
    """Add the latest position of each row's station at or before ``time_col``, or nulls if there is none."""
    return as_of_join(
        df, changes, ["station_id"], time_col, "position_at", "sequence", block_seconds
    )


def build_position_history(stations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station positions, with version numbers and validity periods.

    A new version starts when longitude or latitude changes; altitude is ignored.
    """
    key_cols = ["station_id"]
    block = period_index("stored_at", HOUR)
    order_cols = ["stored_at", "sequence", "site"]
    records = (
        with_sequence(filter_valid_stations(stations))
        .withColumn("site", site())
        .select(*key_cols, *order_cols)
    )
    with_previous = materialize(
        with_lag(records, key_cols, block, order_cols, col("site"), "previous_site")
    )
    change_flag = (~col("site").eqNullSafe(col("previous_site"))).cast("int")
    versions = materialize(
        running_sum(with_previous, key_cols, block, order_cols, change_flag, "version")
        .groupBy("station_id", col("version").cast("int").alias("version"), "site")
        .agg(F.min("stored_at").alias("valid_from"), count("*").alias("records"))
    )
    next_versions = versions.select(
        "station_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["station_id", "version"], "left").select(
        "station_id", "version", "site.*", "valid_from", "valid_to", "records"
    )


def compute_station_coverage(stations: DataFrame, windows: DataFrame) -> DataFrame:
    """Classify each station ID in either store by whether it has windows, station records and a valid position."""
    station_stats = (
        stations.filter(isnotnull("station_id"))
        .groupBy("station_id")
        .agg(
            count("*").alias("station_records"),
            count_if(has_valid_position()).alias("usable"),
        )
    )
    window_stats = windows.groupBy("station_id").agg(
        count_distinct("window_start").alias("windows"),
        F.max("window_end").alias("last_window_end"),
    )
    status = (
        when(isnull("windows"), "silent")
        .when(isnull("station_records"), "unlisted")
        .when(col("usable") == 0, "no_position")
        .otherwise("located")
    )
    return station_stats.join(with_text_id(window_stats), "station_id", "full").select(
        "station_id",
        status.alias("status"),
        zeroifnull("station_records").alias("station_records"),
        zeroifnull("windows").alias("windows"),
        "last_window_end",
    )


def catalog_changes(catalogs: DataFrame) -> DataFrame:
    """Return the stations added, removed or moved between consecutive valid catalogs of each feed."""
    is_valid = (
        isnull("cause")
        & isnotnull("station_id")
        & isnotnull("longitude")
        & isnotnull("latitude")
    )
    items = materialize(
        catalog_items(catalogs)
        .filter("has_array")
        .select(
            "catalog_id",
            "feed",
            "fetched_at",
            "position",
            "station_id",
            when(is_valid, site()).alias("site"),
        )
    )
    snapshots = items.select("catalog_id", "feed", "fetched_at").distinct()
    catalog_pairs = with_lag(
        snapshots,
        ["feed"],
        period_index("fetched_at", HOUR),
        ["fetched_at", "catalog_id"],
        col("catalog_id"),
        "previous_id",
    ).filter(isnotnull("previous_id"))
    # Each catalog is joined twice: as the new side of its own diff and as the old side of the next.
    sides = explode(
        create_map(lit("old"), "previous_id", lit("new"), "catalog_id")
    ).alias("side", "listing_id")
    listings = items.filter(isnotnull("site")).select(
        col("catalog_id").alias("listing_id"), "station_id", "position", "site"
    )

    def get_last_site(side: str) -> Column:
        return F.max(when(col("side") == side, struct("position", "site"))).site.alias(
            side
        )

    site_pairs = (
        catalog_pairs.select("catalog_id", "feed", sides)
        .join(listings, "listing_id")
        .groupBy("catalog_id", "station_id", "feed")
        .agg(get_last_site("old"), get_last_site("new"))
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("moved")
    )
    return site_pairs.filter(~old.eqNullSafe(new)).select(
        "catalog_id",
        "station_id",
        "feed",
        change_type.alias("change"),
        *(
            col(side)[axis].alias(f"{side}_{axis}")
            for side in ("old", "new")
            for axis in ("longitude", "latitude")
        ),
    )

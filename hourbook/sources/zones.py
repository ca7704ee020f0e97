"""Map the Windows time zone names used by mailboxes and payloads to IANA zones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.joins import ColumnNames, skew_aware_join
from hourbook.sources.store import Store
from hourbook.sources.tables import (
    MAILBOX_SETTINGS,
    ZONE_PRIMARY,
    ZONE_XML,
    create_literal_df,
)

# Mappings that take precedence over both zone maps.
ZONE_OVERRIDES = {"W. Europe Standard Time": "Europe/Amsterdam"}
DEFAULT_ZONE = "UTC"

# Territory code that marks a Windows name's worldwide default zone in the XML map.
WORLD_TERRITORY = "001"

# IANA zones that Spark accepts although Java does not list them.
_UNLISTED_ZONES = ("EST", "HST", "MST")

# Zone maps do not grow with the data, so they are broadcast even when other tables are not.
_ZONE_MAP_BYTES = 10 * 1024 * 1024

_FRAGMENT_SCHEMA = (
    "mapZone array<struct<_other: string, _territory: string, _type: string>>,"
    " _VALUE string, malformed string"
)
_FRAGMENT_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def is_known_zone(spark: SparkSession, column: str) -> Column:
    """Check whether the column holds a single IANA zone name that Spark supports."""
    java = spark.sparkContext._jvm.java
    java_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    known_zones = sorted(
        name
        for name in (*java_zones, *_UNLISTED_ZONES)
        if not name.startswith("SystemV/")
    )
    return F.array_contains(F.split(F.lit(" ".join(known_zones)), " "), F.col(column))


def parse_xml_zone_elements(fragments: DataFrame) -> DataFrame:
    """Parse zone names and territory from fragments that are one well-formed ``mapZone`` element.

    ``worldwide`` flags the entries that give a Windows name's territory-independent default zone.
    """
    wrapped_xml = F.concat(F.lit("<line>"), "fragment", F.lit("</line>"))
    parsed = F.from_xml(wrapped_xml, _FRAGMENT_SCHEMA, _FRAGMENT_OPTIONS)
    is_worldwide = f"_territory = '{WORLD_TERRITORY}' AND _other <> '' AND _type <> ''"
    return (
        fragments.select("line_no", F.inline(F.array(parsed)))
        .filter("malformed IS NULL AND _VALUE IS NULL AND size(mapZone) = 1")
        .select("line_no", F.inline("mapZone"))
        .selectExpr(
            "line_no",
            "_other AS windows_name",
            "_territory AS territory",
            "_type AS iana_name",
            f"coalesce({is_worldwide}, false) AS worldwide",
        )
    )


def parse_worldwide_zone_entries(fragments: DataFrame) -> DataFrame:
    """Parse the worldwide entries from XML fragments, skipping comments and malformed input."""
    entries = parse_xml_zone_elements(fragments).filter("worldwide")
    return entries.select("windows_name", "iana_name", "line_no")


def build_zone_lookup(inputs: Store) -> DataFrame:
    """Build a lookup table with one ``zone_name`` per ``windows_name``.

    Overrides take precedence, then the primary map, then the XML map; ``resolved_by`` records the
    source. Entries that do not name exactly one known zone are skipped.
    """
    overrides = create_literal_df(
        inputs.spark, ZONE_PRIMARY.columns, ZONE_OVERRIDES.items()
    )
    return (
        parse_worldwide_zone_entries(inputs.read(ZONE_XML))
        .selectExpr("*", "3 AS rank", "'xml' AS resolved_by")
        .union(inputs.read(ZONE_PRIMARY).selectExpr("*", "NULL", "2", "'primary'"))
        .union(overrides.selectExpr("*", "NULL", "1", "'override'"))
        .filter(is_known_zone(inputs.spark, "iana_name"))
        .groupBy("windows_name")
        .agg(F.expr("min(struct(rank, line_no, iana_name, resolved_by)) AS best"))
        .selectExpr("windows_name", "best.iana_name AS zone_name", "best.resolved_by")
    )


def with_zone_name(
    df: DataFrame, zone_lookup: DataFrame, spread_by: ColumnNames
) -> DataFrame:
    """Join the :func:`build_zone_lookup` columns on ``windows_name``; unknown names get nulls."""
    return skew_aware_join(
        df,
        zone_lookup,
        "windows_name",
        "left",
        spread_by=spread_by,
        broadcast_limit=_ZONE_MAP_BYTES,
    )


def read_zone_settings(inputs: Store) -> DataFrame:
    """Read the deduplicated mailbox time zone settings, with the zone as ``windows_name``."""
    settings = inputs.read(MAILBOX_SETTINGS)
    return settings.selectExpr("user_email", "time_zone AS windows_name").distinct()


def with_mailbox_zone(
    df: DataFrame, inputs: Store, spread_by: ColumnNames
) -> DataFrame:
    """Add ``windows_name``, ``zone_name`` and ``resolved_by`` for each row's ``user_email``.

    Mailboxes with a missing or unknown setting fall back to the default zone.
    """
    with_settings = skew_aware_join(
        df, read_zone_settings(inputs), "user_email", "left", spread_by=spread_by
    )
    resolved = with_zone_name(with_settings, build_zone_lookup(inputs), spread_by)
    return resolved.fillna({"zone_name": DEFAULT_ZONE, "resolved_by": "default"})

"""Read and parse raw response pages from the calendar service.

A page is *good* if its payload is valid JSON whose first response has status 200. A *fetch* is
the set of pages for one run and mailbox; it is *usable* only if all of its pages are good.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.operators.joins import (
    repartition_if_small,
    skew_aware_join,
    materialize_unless_small,
)
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENT_PAGES

FETCH_KEY = ("run_id", "user_email")
PAGE_KEY = (*FETCH_KEY, "page_no")
ENTRY_KEY = (*PAGE_KEY, "position")
"""Unique key of an entry. Sorting by it gives arrival order."""

STATUS_OK = 200
STATUS_THROTTLED = 429

# Entry fields to parse, named as in the service's API. Other keys are ignored.
ENTRY_FIELDS = {
    "id": "string",
    "subject": "string",
    "body": "struct<content: string>",
    "organizer": "struct<emailAddress: struct<name: string>>",
    "start": "struct<dateTime: string, timeZone: string>",
    "end": "struct<dateTime: string, timeZone: string>",
    "lastModifiedDateTime": "string",
    "categories": "array<string>",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The field name is random so that no payload can spoof it.
_JSON_SENTINEL = f"seal_{uuid4().hex}"


def read_pages(inputs: Store) -> DataFrame:
    """Read all landed pages, including duplicates."""
    return repartition_pages(inputs.read(EVENT_PAGES))


def repartition_pages(pages: DataFrame) -> DataFrame:
    """Repartition small inputs to parse on all cores, since decompressed payloads are large."""
    return repartition_if_small(pages, PAGE_KEY)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page key."""
    return pages.dropDuplicates(list(PAGE_KEY))


def parse_page_outcomes(pages: DataFrame, count_entries: bool = False) -> DataFrame:
    """Replace each payload with ``status``, ``is_good`` and, optionally, an ``entries`` count."""
    body_ddl = (
        ", body: struct<value: array<struct<id: string>>>" if count_entries else ""
    )
    parsed = _with_first_response(pages, f"struct<status: int{body_ddl}>")
    outcomes = parsed.withColumn("is_good", F.col("status").eqNullSafe(STATUS_OK))
    if not count_entries:
        return outcomes
    entry_count = F.coalesce(
        F.when(F.col("is_good"), F.array_size("body.value")), F.lit(0)
    )
    return outcomes.withColumn("entries", entry_count).drop("body")


def decode(pages: DataFrame, *fields: str) -> DataFrame:
    """Replace each payload with ``is_good`` and, for good pages, an ``entries`` array.

    Pass a subset of ``ENTRY_FIELDS`` to decode only those fields. Jobs that need both outcomes and
    entries should materialize the result to avoid reparsing or shuffling payloads.
    """
    entry_ddl = ", ".join(
        f"`{name}`: {ENTRY_FIELDS[name]}" for name in fields or ENTRY_FIELDS
    )
    response_schema = (
        f"struct<status: int, body: struct<value: array<struct<{entry_ddl}>>>>"
    )
    is_good = F.col("status").eqNullSafe(STATUS_OK)
    return (
        _with_first_response(pages, response_schema)
        .withColumns(
            {"is_good": is_good, "entries": F.when(is_good, F.col("body.value"))}
        )
        .drop("status", "body")
    )


def explode_entries(decoded_pages: DataFrame) -> DataFrame:
    """Explode decoded pages into one row per ``entry``, with its zero-based ``position``."""
    entries = F.posexplode("entries").alias("position", "entry")
    return decoded_pages.select("*", entries).drop("is_good", "entries")


def summarize_fetches(outcomes: DataFrame) -> DataFrame:
    """Aggregate page outcomes into a ``usable`` flag and start and end times per fetch."""
    return outcomes.groupBy(*FETCH_KEY).agg(
        F.bool_and("is_good").alias("usable"),
        F.min("fetched_at").alias("began_at"),
        F.max("fetched_at").alias("ended_at"),
    )


def get_latest_usable_fetches(outcomes: DataFrame) -> DataFrame:
    """Return each mailbox's usable fetch with the highest run ID, if any. Requires ``is_good``."""
    usable_fetches = summarize_fetches(outcomes).filter("usable")
    return usable_fetches.groupBy("user_email").agg(
        *(
            F.max_by(name, "run_id").alias(name)
            for name in ("run_id", "began_at", "ended_at")
        )
    )


def filter_usable_pages(outcomes: DataFrame) -> DataFrame:
    """Drop all pages of any fetch that contains a failed page. Requires ``is_good``."""
    failed_fetches = materialize_unless_small(
        outcomes.filter("NOT is_good").select(*FETCH_KEY).distinct()
    )
    return skew_aware_join(
        outcomes, failed_fetches, FETCH_KEY, "left_anti", spread_by="page_no"
    )


def _with_first_response(pages: DataFrame, response_schema: str) -> DataFrame:
    """Replace ``payload`` with the fields of its first response, or nulls if the JSON is invalid.

    Spark ignores anything after the first JSON value, so the payload is wrapped in an array and
    followed by a sentinel it cannot spoof. The sentinel is the second element only if the payload
    is exactly one value. Payloads that do not match the schema are reparsed leniently, so a type
    mismatch nulls only the affected field. Only the status is strict: it must be an integer.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_JSON_SENTINEL}":['),
        "payload",
        F.lit(f',{{"{_JSON_SENTINEL}":true}}]}}'),
    )
    item_schema = (
        f"struct<responses: array<{response_schema}>, {_JSON_SENTINEL}: boolean>"
    )
    schema = f"struct<{_JSON_SENTINEL}: array<{item_schema}>, misfit: string>"

    def cast_leniently(variant: Column) -> Column:
        status = F.try_variant_get(
            variant, f"$.{_JSON_SENTINEL}[0].responses[0].status", "variant"
        )
        return F.when(F.schema_of_variant(status) == "BIGINT", variant.try_cast(schema))

    def reparse_if_corrupt(parsed: Column) -> Column:
        reparsed = F.transform(F.array(F.try_parse_json(wrapped_json)), cast_leniently)[
            0
        ]
        return F.when(parsed["misfit"].isNull(), parsed).otherwise(reparsed)[
            _JSON_SENTINEL
        ]

    def get_first_response(items: Column) -> Column:
        return F.when(
            F.get(items, 1)[_JSON_SENTINEL], F.get(F.get(items, 0)["responses"], 0)
        )

    # Passing the result through a generator keeps downstream filters from repeating the parse.
    parsed_array = F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))
    fields = F.inline(
        F.transform(F.transform(parsed_array, reparse_if_corrupt), get_first_response)
    )
    return pages.select("*", fields).drop("payload")

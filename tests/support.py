"""Helpers for building test tables and comparing results. All people and addresses are fictional."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hourbook.definitions import build_definition_query
from hourbook.sources.tables import (
    CATEGORIES,
    EVENTS,
    INPUT_TABLES,
    LINKS,
    STORED_TABLES,
)

ANN = "ann@corp.example"
BO = "bo@corp.example"
CY = "cy@corp.example"
STORED_AT = datetime(2024, 1, 1)

TABLES = {table.name: table for table in (*STORED_TABLES, *INPUT_TABLES)}

_USER_STRUCT = pa.struct(
    [
        (name, pa.string())
        for name in ("id", "display_name", "mail", "user_principal_name")
    ]
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    TABLES["user_pages"].columns["users"]: pa.list_(_USER_STRUCT),
}


def at(timestamp):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_event(
    event_id, start="2025-01-15 09:00", end=None, categories=(), **overrides
):
    """Build an event row with category names. Defaults to one hour in Ann's mailbox."""
    start = at(start)
    return {
        "event_id": event_id,
        "user_email": ANN,
        "user_name": "Ann",
        "subject": "Work",
        "description": "",
        "start_date": start,
        "end_date": at(end) or (start and start + timedelta(hours=1)),
        "last_modified": STORED_AT,
        "is_deleted": False,
        "created_at": STORED_AT,
        "updated_at": STORED_AT,
        "categories": categories and list(categories),
        **overrides,
    }


def stored(events, unused=()):
    """Build the event, category and link tables, assigning category IDs in first-seen order."""
    names = dict.fromkeys(
        [*unused, *(name for row in events for name in row["categories"])]
    )
    ids = {name: 10 * index for index, name in enumerate(names, start=1)}
    audit_columns = {"created_at": STORED_AT, "updated_at": STORED_AT}
    return {
        EVENTS.name: events,
        CATEGORIES.name: [
            {"category_id": ids[name], "name": name, **audit_columns} for name in names
        ],
        LINKS.name: [
            {**row, "category_id": ids[name]}
            for row in events
            for name in row["categories"]
        ],
    }


def staged(arrival_no, event_id, *args, **overrides):
    """Build an event version staged `arrival_no` minutes after 2025-01-20 00:00."""
    staged_at = datetime(2025, 1, 20) + timedelta(minutes=arrival_no)
    return make_event(
        event_id,
        *args,
        **{"arrival_no": arrival_no, "staged_at": staged_at, **overrides},
    )


def entry(
    event_id,
    start="2025-01-15T09:00:00",
    end="2025-01-15T10:00:00",
    zone=None,
    **overrides,
):
    """Build an event payload in the calendar API's format."""
    times = {"start": start, "end": end}
    return {
        "id": event_id,
        **{
            key: {"dateTime": timestamp, "timeZone": zone}
            for key, timestamp in times.items()
        },
        **overrides,
    }


def page(run_id, page_no, entries=(), status=200, **overrides):
    """Build a raw API page for Ann's mailbox, fetched `run_id` hours after 2025-01-15 00:00."""
    return {
        "run_id": run_id,
        "fetched_at": datetime(2025, 1, 15) + timedelta(hours=run_id),
        "user_email": ANN,
        "page_no": page_no,
        "payload": json.dumps(
            {"responses": [{"status": status, "body": {"value": entries}}]}
        ),
        **overrides,
    }


def make_directory_pages(*emails):
    users = [{"id": email, "display_name": email, "mail": email} for email in emails]
    return [{"page_no": 0, "users": users}]


def append_table_file(folder, table_name, rows):
    """Append rows to a table as a single Parquet file."""
    columns = TABLES[table_name].columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_file)
    temp_file.rename(temp_file.with_name(temp_file.name[1:]))


def write_tables(folder, **tables):
    assert tables.keys() <= TABLES.keys()
    for name in TABLES:
        append_table_file(folder, name, tables.get(name, ()))
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query against the tables in `folder`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(folder, name):
    """Run a SQL definition and return its rows as dictionaries."""
    return run_sql(folder, build_definition_query(name)).to_pylist()


def values(df, *columns):
    """Collect DataFrame rows as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def collect_sorted_column(df, column):
    """Collect one DataFrame column as a sorted list."""
    return [value for (value,) in values(df, column)]


def sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: [(value is not None, _to_sort_key(value)) for value in row],
    )


def assert_matches_definition(result, folder, name):
    """Assert that a DataFrame or Arrow table matches the output of a SQL definition."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(folder, build_definition_query(name))
    assert actual.column_names == expected.column_names
    assert _normalize_rows(actual) == _normalize_rows(expected)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_rows_written_by_stage(spark):
    """Return the sum of output and shuffle write records for each stage."""
    stages = _get_retained_stages(spark)
    return Counter(
        {s.stageId(): s.outputRecords() + s.shuffleWriteRecords() for s in stages}
    )


def get_shuffle_bytes_by_stage(spark):
    """Return the shuffle write bytes for each stage."""
    return Counter(
        {s.stageId(): s.shuffleWriteBytes() for s in _get_retained_stages(spark)}
    )


def _get_retained_stages(spark):
    """Return all stages retained in Spark's status store.

    Spark evicts skipped stages first, so the last N stages may include older ones on a later call.
    """
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    return map(stages.apply, range(stages.size()))


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of the block's queries."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    last_id = max(get_recent_executions(), default=-1)
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        yield plans
    plans += [
        _get_query_plan(status_store, execution)
        for key, execution in get_recent_executions().items()
        if key > last_id
    ]


def _get_query_plan(status_store, execution):
    """Return the physical plan description, falling back to the plan graph.

    Metrics that arrive after a query finishes clear the description but leave the graph intact.
    """
    if description := execution.physicalPlanDescription():
        return description
    nodes = status_store.planGraph(execution.executionId()).allNodes()
    return "\n".join(node.desc() for node in map(nodes.apply, range(nodes.size())))


def _normalize_rows(table):
    rows = (row.values() for row in table.to_pylist())
    return sort_rows(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def _to_sort_key(value):
    return repr(value) if isinstance(value, list) else value

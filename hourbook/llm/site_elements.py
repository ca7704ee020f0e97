"""Store wrappers as one row per host and element path, so no task has to hold an entire site.

Pages with the same paths share a ``layout`` hash, the join key for looking up path statistics.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hourbook.llm.batches import Columns, map_chunks
from hourbook.llm.frames import write_staging_table
from hourbook.llm.wrappers import Site, TextStats, Wrapper, hash_path
from hourbook.operators.joins import skew_aware_join

PAGE_CHUNK_BYTES = 1 << 23

_ELEMENTS_SCHEMA = """
    layout binary, path binary, repeated boolean,
    pages long, chars long, constant long, story long, edges array<long>
"""
_COLUMNS = [column.split()[0] for column in _ELEMENTS_SCHEMA.split(",")]
_MAX_BROADCAST_BYTES = 32 << 20


def hash_layout(host: str, page: Wrapper) -> bytes:
    """Hash the host together with the keys of all elements on the page."""
    return xxh3_128_digest(
        repr([host, *(list(node.children) for node in page.walk())]).encode()
    )


def extract_page_elements(pages: DataFrame) -> DataFrame:
    """Extract elements from each ``host``'s ``html``, pre-aggregating each chunk by layout."""
    return map_chunks(
        pages,
        _merge_layouts,
        _ELEMENTS_SCHEMA,
        text="html",
        chunk_bytes=PAGE_CHUNK_BYTES,
    )


def extract_wrapper_elements(wrappers: DataFrame) -> DataFrame:
    """Flatten each ``host``'s ``wrapper`` into one row per ``path``."""
    rows = wrappers.select("host", "wrapper").dropna()
    return map_chunks(rows, _split_wrappers, _ELEMENTS_SCHEMA, text="wrapper").drop(
        "layout"
    )


def aggregate_shared_elements(page_elements: DataFrame) -> DataFrame:
    """Aggregate element statistics by ``path`` across all pages.

    Paths found on only one page are dropped, since that page already has all their statistics.
    """
    constant_expr = "if(count({0}) = count(*) AND min({0}) = max({0}), min({0}), NULL) AS {0}".format
    totals = page_elements.groupBy("path").agg(
        F.bool_or("repeated").alias("repeated"),
        F.sum("pages").alias("pages"),
        F.sum("chars").alias("chars"),
        F.expr(constant_expr("constant")),
        F.expr(constant_expr("story")),
    )
    totals = write_staging_table(totals.filter("pages > 1"))
    edges = (
        page_elements.select("path", "pages", F.explode("edges").alias("edge"))
        .groupBy("path", "edge")
        .agg(F.sum("pages").alias("pages"))
        .filter("pages > 1")
    )
    common_edges = skew_aware_join(
        edges, totals, ["path", "pages"], "left_semi", spread_by="edge"
    )
    edges_by_path = common_edges.groupBy("path").agg(
        F.collect_list("edge").alias("edges")
    )
    return totals.join(edges_by_path, "path", "left")


def with_sites(
    pages: DataFrame, page_elements: DataFrame, site_elements: DataFrame
) -> DataFrame:
    """Add a JSON ``site`` column with the elements at each page's paths; see :func:`read_site`."""
    paths = page_elements.select("layout", "path").distinct()
    layout_elements = skew_aware_join(
        paths, write_staging_table(site_elements), "path", spread_by="layout"
    )
    element = F.struct(F.hex("path").alias("path"), *_COLUMNS[2:])
    site = F.to_json(F.collect_list(element)).alias("site")
    sites = write_staging_table(layout_elements.groupBy("layout").agg(site))
    # Similar layouts compress so well that file size underestimates the broadcast size.
    total_bytes = sites.agg(F.sum(F.octet_length("site"))).first()[0] or 0
    limit = None if total_bytes <= _MAX_BROADCAST_BYTES else -1
    return skew_aware_join(
        pages, sites, "layout", "left", spread_by="page_id", broadcast_limit=limit
    )


def read_site(site: str | None) -> Site:
    """Parse the ``site`` JSON that :func:`with_sites` added to a page."""
    rows = json.loads(site) if site else []
    return {
        bytes.fromhex(row["path"]): (row["repeated"], _row_to_text_stats(row))
        for row in rows
    }


def _row_to_text_stats(row: dict) -> TextStats | None:
    if "chars" not in row:
        return None
    constant = row.get("constant")
    story = row.get("story")
    edges = row.get("edges", [])
    return TextStats(row["pages"], row["chars"], constant, story, edges)


def _merge_layouts(chunk: pa.RecordBatch) -> Columns:
    merged: dict[tuple[str, bytes], Wrapper] = {}
    page_counts = Counter()
    for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
        page, _ = Wrapper.of_page(html)
        key = host, hash_layout(host, page)
        merged[key] = merged[key].aligned(page) if key in merged else page
        page_counts[key] += 1
    return _rows_to_columns(
        [
            row
            for key in page_counts
            for row in _rows(merged.pop(key), *key, page_counts[key])
        ]
    )


def _split_wrappers(chunk: pa.RecordBatch) -> Columns:
    wrappers = zip(
        map(Wrapper.from_json, chunk["wrapper"].to_pylist()), chunk["host"].to_pylist()
    )
    return _rows_to_columns(
        [row for wrapper, host in wrappers for row in _rows(wrapper, host)]
    )


def _rows(
    wrapper: Wrapper,
    host: str,
    layout: bytes | None = None,
    page_count: int | None = None,
) -> Iterator[tuple]:
    empty_stats = page_count, None, None, None, None
    for path, repeated, element in wrapper.elements(hash_path(host)):
        yield layout, path, repeated, *(
            element.text[:-1] if element.text else empty_stats
        )


def _rows_to_columns(rows: list[tuple]) -> Columns:
    return {name: [row[i] for row in rows] for i, name in enumerate(_COLUMNS)}

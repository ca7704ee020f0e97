"""Extract article text from web pages, using a wrapper inferred from all pages of each host."""

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.article_slots import extract_article_text
from hourbook.llm.batches import Batches, Columns, map_chunks, map_partitions
from hourbook.llm.frames import deduplicate_by_id, write_staging_table
from hourbook.llm.site_elements import (
    PAGE_CHUNK_BYTES,
    extract_page_elements,
    extract_wrapper_elements,
    hash_layout,
    read_site,
    aggregate_shared_elements,
    with_sites,
)
from hourbook.llm.wrappers import Site, Wrapper, hash_path
from hourbook.operators.joins import repartition_if_small

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_WRAPPERS_SCHEMA = "host string, part long, wrapper string"
_PARSED_PAGES_SCHEMA = (
    "page_id long, url string, host string, layout binary, page binary"
)
_PARTS_PER_HOST = 64
_WRAPPERS_PER_BATCH = 256


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, including the title.

    Character references are decoded, whitespace is collapsed and blocks are joined with a space.
    Null or empty pages produce empty text. Each page is aligned with its host's wrapper, which is
    inferred from all the host's pages unless ``wrappers`` is given. Pages without a host, and
    sections unique to one page, fall back to single-page heuristics.

    A page is joined only to the element paths it contains, so wrappers can be arbitrarily large.
    Pages are shuffled only if their layout metadata is too large to broadcast, in which case common
    layouts are salted.
    """
    return map_chunks(
        _parse_pages_with_sites(pages, wrappers),
        _extract_chunk_text,
        "page_id long, url string, text string",
        text="page",
        chunk_bytes=PAGE_CHUNK_BYTES,
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host``, serialised as JSON for ``Wrapper.from_json``.

    A wrapper holds every element that appears on more than one page, in a single value that can be
    inspected or reused for later pages. Pages with the same shape are merged first. Each host's
    shapes are then aligned in a deterministic order, first within buckets and then across them.
    """
    parsed = _parse_pages_with_sites(pages).filter("host IS NOT NULL")
    rows = map_chunks(
        parsed,
        _merge_page_wrappers,
        _WRAPPERS_SCHEMA,
        text="page",
        chunk_bytes=PAGE_CHUNK_BYTES,
    )
    for num_buckets in (_PARTS_PER_HOST, 1):
        sorted_rows = (
            rows.selectExpr("host", f"part % {num_buckets} AS whole", "part", "wrapper")
            .repartition("host", "whole")
            .sortWithinPartitions("host", "whole", "part")
        )
        rows = map_partitions(sorted_rows, _align_partial_wrappers, _WRAPPERS_SCHEMA)
    return rows.drop("part")


def _with_hosts(pages: DataFrame) -> DataFrame:
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    return repartition_if_small(
        deduplicate_by_id(rows, "page_id", "html"), "page_id"
    ).withColumn("host", host)


def _parse_pages_with_sites(
    pages: DataFrame, wrappers: DataFrame | None = None
) -> DataFrame:
    pages_with_hosts = _with_hosts(pages)
    page_elements = write_staging_table(
        extract_page_elements(
            pages_with_hosts.filter("host IS NOT NULL").select("host", "html")
        )
    )
    site_elements = (
        aggregate_shared_elements(page_elements)
        if wrappers is None
        else extract_wrapper_elements(wrappers)
    )
    return with_sites(
        map_chunks(pages_with_hosts, _parse_chunk, _PARSED_PAGES_SCHEMA, text="html"),
        page_elements,
        site_elements,
    )


def _parse_chunk(chunk: pa.RecordBatch) -> Columns:
    layouts, pages = [], []
    for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
        page, blocks = Wrapper.of_page(html)
        layouts.append(host and hash_layout(host, page))
        pages.append(pickle.dumps((page, blocks)))
    passthrough_columns = {name: chunk[name] for name in ("page_id", "url", "host")}
    return {**passthrough_columns, "layout": layouts, "page": pages}


def _deserialize_pages(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[str | None, Site, Wrapper, list[str]]]:
    read_site_cached = lru_cache(maxsize=_WRAPPERS_PER_BATCH)(read_site)
    for host, site, page in zip(
        *(chunk[name].to_pylist() for name in ("host", "site", "page"))
    ):
        yield host, read_site_cached(site), *pickle.loads(page)


def _merge_page_wrappers(chunk: pa.RecordBatch) -> Columns:
    merged: dict[tuple[str, int], Wrapper] = {}
    for host, site, page, _ in _deserialize_pages(chunk):
        page = page.shared(hash_path(host), site)
        key = host, page.shape()
        merged[key] = merged[key].aligned(page) if key in merged else page
    return _wrappers_to_columns(merged)


def _align_partial_wrappers(batches: Batches) -> Iterator[Columns]:
    """Merge a sorted stream of partial wrappers into one per host and bucket (``whole``)."""
    rows = (row for batch in batches for row in batch.to_pylist())
    merged: dict[tuple[str, int], Wrapper] = {}
    for key, bucket_rows in groupby(rows, itemgetter("host", "whole")):
        partial_wrappers = (
            _merge_wrapper_rows(part_rows)
            for _, part_rows in groupby(bucket_rows, itemgetter("part"))
        )
        merged[key] = reduce(Wrapper.aligned, partial_wrappers)
        if len(merged) == _WRAPPERS_PER_BATCH:
            yield _wrappers_to_columns(merged)
            merged = {}
    yield _wrappers_to_columns(merged)


def _merge_wrapper_rows(rows: Iterable[dict]) -> Wrapper:
    return reduce(Wrapper.aligned, (Wrapper.from_json(row["wrapper"]) for row in rows))


def _wrappers_to_columns(wrappers: dict[tuple[str, int], Wrapper]) -> Columns:
    return {
        "host": [host for host, _ in wrappers],
        "part": [part for _, part in wrappers],
        "wrapper": [wrapper.to_json() for wrapper in wrappers.values()],
    }


def _extract_chunk_text(chunk: pa.RecordBatch) -> Columns:
    texts = [
        extract_article_text(
            page.on_site(hash_path(host), site) if site else page, blocks
        )
        for host, site, page, blocks in _deserialize_pages(chunk)
    ]
    return {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}

"""Read the landing zone, a plain folder of tables delivered by upstream systems.

Each table is a file or folder of files named ``<name>.parquet`` or ``<name>.json`` (JSON Lines).
The XML zone map may also be supplied as the original document, ``zone_xml.xml``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hourbook.sources.files import SharedPath
from hourbook.sources.tables import EVENT_PAGES, ZONE_XML, MissingTableError, Table
from hourbook.sources.zone_document import read_zone_elements

_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Fields recoverable from a corrupt line. A run ID is accepted only if it was not truncated.
_RECOVERABLE_FIELD_PATTERNS = {
    "run_id": r"-?\d+(?=\s*[,}])",
    "fetched_at": _JSON_STRING_PATTERN,
    "user_email": _JSON_STRING_PATTERN,
    "page_no": r"-?\d+",
}


@dataclass(frozen=True)
class LandingZone:
    """Read-only access to the tables under ``path``, using their declared schemas."""

    spark: SparkSession
    path: str

    def format_of(self, table: Table) -> str | None:
        """Return the table's file format, or ``None`` if the table is missing."""
        formats = (
            ("parquet", "json", "xml") if table is ZONE_XML else ("parquet", "json")
        )
        for file_format in formats:
            if SharedPath(
                self.spark, f"{self.path}/{table.name}.{file_format}"
            ).exists():
                return file_format
        return None

    def read(self, table: Table) -> DataFrame:
        """Read all landed rows of a table.

        A corrupt JSON line in the event pages counts as a failed page of its fetch. Any other
        corrupt line raises an error, because skipping it could hide missing data. ``PAGE_LINES``
        is the exception: it includes all corrupt lines.
        """
        file_format = self._required_format(table)
        path = f"{self.path}/{table.name}.{file_format}"
        if file_format == "xml":
            return read_zone_elements(self.spark, path)
        return _load(self.spark.read, path, file_format, table)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files as they arrive, parsing them as :meth:`read` does."""
        file_format = self._required_format(table)
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        # A glob pattern lets the source be either a single file or a folder.
        pattern = f"{self.path}/{{{table.name}.{file_format}}}"
        return _load(
            self.spark.readStream.options(**options), pattern, file_format, table
        )

    def _required_format(self, table: Table) -> str:
        file_format = self.format_of(table)
        if file_format is None:
            raise MissingTableError(f"There is no table {table.name} in {self.path}")
        return file_format


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_format: str,
    table: Table,
) -> DataFrame:
    if table.name != EVENT_PAGES.name:
        return reader.load(path, file_format, table.schema, mode="FAILFAST")
    if file_format == "json":
        pages = _parse_page_lines(reader.text(path), strict=table is EVENT_PAGES)
        return pages.select(*table.columns)
    pages = reader.load(path, file_format, EVENT_PAGES.schema)
    if table is EVENT_PAGES:
        return pages
    return pages.selectExpr(
        "*", "_metadata.file_path AS file", "string(NULL) AS damaged_line"
    )


def _parse_page_lines(lines: DataFrame, strict: bool) -> DataFrame:
    """Parse each line as a page. Corrupt lines keep any recoverable key fields but no payload."""
    recovered_fields = (
        F.nullif(F.regexp_extract("value", rf'"{name}"\s*:\s*{pattern}', 0), F.lit(""))
        for name, pattern in _RECOVERABLE_FIELD_PATTERNS.items()
    )
    recovered_json = F.concat(
        F.lit("{"), F.concat_ws(",", *recovered_fields), F.lit("}")
    )
    schema = f"{EVENT_PAGES.schema}, misfit string"
    options = {"columnNameOfCorruptRecord": "misfit"}
    parsed = F.explode(F.array(F.from_json("value", schema, options))).alias("page")
    is_valid = F.expr(
        " AND ".join(
            [
                "page.misfit IS NULL",
                *(f"page.{name} IS NOT NULL" for name in _RECOVERABLE_FIELD_PATTERNS),
            ]
        )
    )
    page = F.when(is_valid, F.col("page")).otherwise(
        F.from_json(recovered_json, schema, options)
    )
    pages = (
        lines.filter("trim(value) <> ''")
        .select("value", F.col("_metadata.file_path").alias("file"), parsed)
        .select(
            F.inline(F.array(page)),
            "file",
            F.when(~is_valid, F.col("value")).alias("damaged_line"),
        )
    )
    has_key = " AND ".join(
        f"{name} IS NOT NULL" for name in _RECOVERABLE_FIELD_PATTERNS
    )
    key_assertion = f"assert_true({has_key}, 'A line is damaged beyond recognition in ' || file) IS NULL"
    return pages.filter(key_assertion) if strict else pages

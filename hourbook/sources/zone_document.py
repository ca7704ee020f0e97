"""Read the time zone map from its published XML document, regardless of formatting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BOM_OR_DOCTYPE_PATTERN = r"(?s)^\uFEFF|<!DOCTYPE[^\[>]*(\[.*?\]\s*)?>"
_NON_ELEMENT_PATTERN = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_START_TAG_PATTERN = r"""(<mapZone(?:\s+[^\s=]+\s*=\s*(?:"[^"]*"|'[^']*'))*)\s*/?>"""


def read_zone_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``mapZone`` element, at any depth, as a ``fragment`` numbered by ``line_no``.

    Raises ``ValueError`` if the document is not well-formed. External DTDs are never fetched.
    """
    document = spark.read.text(path, wholetext=True).select(
        F.regexp_replace("value", _BOM_OR_DOCTYPE_PATTERN, "").alias("xml")
    )
    try:
        document.select(F.xpath_boolean("xml", F.lit("/*"))).collect()
    except Exception as error:
        if "Invalid XML document" in str(error) or "SAXParseException" in str(error):
            raise ValueError(f"{path} is not well-formed XML") from error
        raise
    if document.filter("xml <> ''").isEmpty():
        raise ValueError(f"{path} is not well-formed XML: it is empty")
    # A regex is safe on well-formed XML with comments, CDATA and processing instructions removed.
    tags = F.regexp_extract_all(
        F.regexp_replace("xml", _NON_ELEMENT_PATTERN, ""), F.lit(_START_TAG_PATTERN), 1
    )
    indexed_tags = document.select(F.posexplode(tags).alias("index", "tag"))
    return indexed_tags.selectExpr("index + 1L AS line_no", "tag || '/>' AS fragment")

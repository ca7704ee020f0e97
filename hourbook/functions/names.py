"""Classification and normalization of category names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.functions import ColumnOrName

# Markers that identify project and activity categories, matched as case-insensitive substrings.
PROJECT_MARKER = "[project]"
ACTIVITY_MARKER = "[activity]"


def is_project(name: ColumnOrName = "name") -> Column:
    """Return whether the name contains the project marker."""
    return F.lower(name).contains(PROJECT_MARKER)


def is_activity(name: ColumnOrName = "name") -> Column:
    """Return whether the name contains the activity marker. A name can contain both markers."""
    return F.lower(name).contains(ACTIVITY_MARKER)


def category_key(name: ColumnOrName = "name") -> Column:
    """Return the join key for a category name, ignoring case and trailing spaces."""
    return F.lower(F.rtrim(name))


def normalize_name(name: ColumnOrName = "name") -> Column:
    """Lowercase the name and remove all spaces, for looser matching during cleanup."""
    return F.lower(F.replace(name, F.lit(" "), F.lit("")))

"""Column expressions for page titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, replace


def normalize_title(title_col: str) -> Column:
    """Lowercase a title, replace spaces with underscores and trim underscores from both ends."""
    underscore = lit("_")
    return btrim(replace(lower(title_col), lit(" "), underscore), underscore)

"""CSV datasets that are compatible with other tools and round-trip strings losslessly.

Each file has a header. Quotes are doubled as in RFC 4180, a null is an empty field, and the empty
string is ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linkweave.sources.filesystem import Location
from linkweave.sources.schemas import STRING

# By default, Spark escapes with backslashes, trims whitespace and normalizes line endings.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(folder: Location, schema: StructType) -> DataFrame:
    """Read a dataset written by :func:`write_csv`. Files without string columns are splittable."""
    # Spark reads any string equal to nullValue as null, so use a sentinel that matches no field.
    reader = folder.spark.read.options(
        **_DIALECT, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    has_strings = any(field.dataType == STRING for field in schema)
    return reader.csv(folder.uri, schema, multiLine=has_strings)


def write_csv(df: DataFrame, folder: Location) -> DataFrame:
    """Overwrite the dataset in ``folder`` and return a DataFrame that reads it back."""
    df.write.options(**_DIALECT).csv(folder.uri, "overwrite")
    return read_csv(folder, df.schema)

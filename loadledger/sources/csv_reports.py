"""CSV reports that round-trip without losing text, precision or nulls."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as a pair of quotes.
_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Fields may contain line breaks, so the files are not splittable. Limit each to a size suitable for one task.
_ROWS_PER_FILE = 1_000_000


def write_report(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with a directory of CSV files, each with a header. Use gzip if ``compressed`` is set."""
    writer = rows.write.options(
        **_FORMAT, timestampFormat=_TIMESTAMP_FORMAT, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(path, compression="gzip" if compressed else None)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report with the given schema."""
    # Spark also reads quoted empty strings as null unless nullValue is a sentinel that matches no real value.
    return (
        spark.read.schema(schema)
        .options(**_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(path)
    )

"""Export results as folders of CSV or Parquet files for downstream teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimstar.runtime.filesystem import count_entries

# RFC 4180 quoting in UTF-8. Spark's own defaults escape with a backslash and trim values.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# With any other line separator, Spark would rewrite line breaks embedded in values.
_LINE_SEPARATOR = "\n"

_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | {"emptyValue": "", "lineSep": _LINE_SEPARATOR},
    "parquet": {},
}
EXPORT_FORMATS = tuple(_WRITE_OPTIONS)


def export(df: DataFrame, folder: str, file_format: str = "csv") -> None:
    """Write ``df`` to ``folder``, overwriting any previous export. Each CSV file has a header.

    Raises ``FileExistsError`` if the folder contains anything other than a previous export, so
    that a mistyped path cannot delete unrelated files.
    """
    spark = df.sparkSession
    export_glob = f"{{part-*.{file_format},_SUCCESS,_temporary,.*.crc}}"
    if count_entries(spark, folder) != count_entries(spark, folder, export_glob):
        raise FileExistsError(
            f"{folder} holds files that are not from a {file_format} export"
        )
    df.write.save(
        folder, format=file_format, mode="overwrite", **_WRITE_OPTIONS[file_format]
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, **options: object
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or malformed value."""
    strict_options = _CSV_DIALECT | {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**strict_options | options).csv(folder, schema=schema)


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export. All values round-trip, except that empty strings become null."""
    return read_csv(spark, folder, schema, multiLine=True, lineSep=_LINE_SEPARATOR)

"""Lossless CSV exports with header rows.

The files follow RFC 4180 as database loaders expect it: a quote inside a quoted field is doubled,
an empty field is null and ``""`` is an empty string. Whitespace and line breaks are preserved.
"""

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillworks.schemas import Table, to_ddl
from tillworks.sources.folders import Folder
from tillworks.sources.tables import RowCounter, create_overwrite_writer

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_columns(table: Table) -> dict[str, str]:
    """Return a table's export schema, widening ``int`` because values may not fit in 32 bits."""
    return {name: "bigint" if t == "int" else t for name, t in table.types.items()}


def write_export(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Overwrite an export and return its data row count. ``rows_per_file=0`` means no limit."""
    counter = RowCounter(rows)
    writer = create_overwrite_writer(counter.rows, path)
    writer.options(maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS).csv(path)
    return counter.count


def read_export(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    malformed_column: str | None = None,
) -> DataFrame:
    """Read all files of an export by column position, skipping the header of each.

    A malformed record fails the read, unless ``malformed_column`` names a column to capture it.
    """
    if malformed_column is None:
        return (
            _csv_reader(spark)
            .schema(to_ddl(columns))
            .option("mode", "FAILFAST")
            .csv(path)
        )
    reader = _csv_reader(spark).option("columnNameOfCorruptRecord", malformed_column)
    return reader.schema(to_ddl({**columns, malformed_column: "string"})).csv(path)


def merge_export(
    spark: SparkSession, source: str, target: str, num_files: int = 1
) -> int:
    """Rewrite an export as ``num_files`` files with one header each, and return its row count.

    Values are read as strings, so any export can be merged without knowing its schema.
    """
    source_uri, target_uri = (
        Folder(spark, path).uri + "/" for path in (source, target)
    )
    if source_uri.startswith(target_uri):
        raise ValueError(
            f"Writing to {target} would replace the export that is being merged"
        )
    df = _csv_reader(spark).options(mode="FAILFAST", enforceSchema=False).csv(source)
    return write_export(df.repartition(num_files), target, rows_per_file=0)


def estimate_file_count(spark: SparkSession, path: str, bytes_per_file: int) -> int:
    """Estimate how many files of the target size an export needs, with a minimum of one."""
    return max(1, math.ceil(Folder(spark, path).size_in_bytes() / bytes_per_file))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads both empty fields and values equal to nullValue as null. A random sentinel
    # that appears in no file preserves quoted empty strings.
    return spark.read.options(
        multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )

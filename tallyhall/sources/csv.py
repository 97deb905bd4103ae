"""Read and write CSV files with headers, preserving commas, quotes, line breaks and surrounding whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyhall.sources.tables import create_empty_table, replacing

# Maps column names to CSV header names where the two differ.
HEADER_ALIASES = {"height_m": "height(m)", "weight_kg": "weight(kg)"}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a directory of CSV files with headers, overwriting any existing export."""
    with replacing(df.sparkSession, path) as staging_path:
        df.withColumnsRenamed(HEADER_ALIASES).write.options(**_CSV_OPTIONS).csv(
            staging_path
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory into the given schema, matching columns by header name.

    Headers may be in any order or case, and columns not in the schema are ignored. A missing column
    raises `ValueError` if it is `required` and is null otherwise. Empty and unparseable values are null.

    Spark cannot split a file in multiline mode. Pass `multiline=False` for a very large single file
    whose values contain no line breaks.
    """
    options = {**_CSV_OPTIONS, "multiLine": multiline}
    headers = spark.read.options(**options).csv(path).columns
    if not headers:
        return create_empty_table(spark, schema)

    header_to_column = {
        HEADER_ALIASES.get(name, name): name for name in schema.names
    } | {name: name for name in schema.names}
    column_to_header = {
        header_to_column[header.lower()]: header
        for header in headers
        if header.lower() in header_to_column
    }
    if missing := [name for name in required if name not in column_to_header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    header_types = {
        header: schema[name].dataType for name, header in column_to_header.items()
    }
    file_schema = StructType(
        [
            StructField(header, header_types.get(header, StringType()))
            for header in headers
        ]
    )
    source_columns = {name: col(header) for name, header in column_to_header.items()}
    columns = [
        source_columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.read.options(**options).schema(file_schema).csv(path).select(*columns)

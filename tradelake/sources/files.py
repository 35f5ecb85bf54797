"""CSV, JSON and Parquet exports that round-trip losslessly.

An export is a directory of part files, written in parallel. JSON exports use the JSON Lines format.
"""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamReader

from tradelake.arguments import require_choice
from tradelake.errors import TableExistsError
from tradelake.functions.json_text import to_canonical_json
from tradelake.sources.paths import Location, PathName
from tradelake.staging import materialize

FORMATS = ("csv", "json", "parquet")

_EXTENSIONS = {".csv": "csv", ".json": "json", ".parquet": "parquet", ".pq": "parquet"}
_EXPORT_MARKER_FILE = "_EXPORT"

_ISO_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# RFC 4180 quoting. Spark's defaults would trim values and treat backslashes as escapes.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_ISO_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": False, **_ISO_TIMESTAMP_OPTIONS},
    "parquet": {},
}
# An unquoted empty field is null and a quoted one is an empty string. Spark only distinguishes them when
# ``nullValue`` is non-empty, so use a Unicode noncharacter as a sentinel. Headers must match the schema.
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\uffffnull",
    },
    "json": {},
    "parquet": {},
}


def detect_format(path: PathName, file_format: str | None = None) -> str:
    """Return the explicit format if given, otherwise infer it from the file extension."""
    if file_format is not None:
        require_choice("format", file_format.lower(), FORMATS)
        return file_format.lower()
    extension = PurePosixPath(path).suffix.lower()
    require_choice("file extension", extension, _EXTENSIONS)
    return _EXTENSIONS[extension]


def get_sidecar_path(path: PathName, label: str) -> str:
    """Return the path of a sidecar export, e.g. ``gaps.skipped.csv`` for ``gaps.csv``."""
    stem, _, extension = str(path).rstrip("/").rpartition(".")
    return f"{stem}.{label}.{extension}"


def with_export_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a Parquet export, ordered by file path and then by row index."""
    indexed_df = df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            output_col: col("_metadata.row_index") + 1,
        }
    )
    row_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    file_offsets = (
        indexed_df.groupBy("_file").count().select("_file", row_offset.alias("_before"))
    )
    joined_df = indexed_df.join(materialize(file_offsets), "_file")
    return joined_df.select(
        *df.columns, (col(output_col) + col("_before")).alias(output_col)
    )


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings so they can be written to a flat file."""
    return df.withColumns(
        {
            name: to_canonical_json(name, data_type)
            for name, data_type in _get_nested_columns(df.schema).items()
        }
    )


def export(df: DataFrame, path: PathName, file_format: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame that reads the written files.

    An existing export at ``path`` is replaced only after the new write completes, and is kept as a backup
    in a hidden sibling directory. Any other content at ``path`` raises ``TableExistsError``.
    """
    file_format = detect_format(path, file_format)
    target = Location(df.sparkSession, path)
    target_exists = target.exists()
    if (
        target_exists
        and target.children()
        and not (target / _EXPORT_MARKER_FILE).exists()
    ):
        raise TableExistsError(f"{target.path} exists and is not an earlier export")
    if file_format == "csv":
        df = serialize_nested_columns(df)
    write_dir = target.hidden_sibling("draft") if target_exists else target
    (write_dir / _EXPORT_MARKER_FILE).create_text(file_format)
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).mode(
        "append"
    ).save(write_dir.path)
    if target_exists:
        target.rename_to(target.hidden_sibling("replaced"))
        write_dir.rename_to(target)
    return read_export(df.sparkSession, path, df.schema, file_format)


def read_export(
    spark: SparkSession,
    path: PathName,
    schema: StructType | str,
    file_format: str | None = None,
) -> DataFrame:
    """Read CSV, JSON or Parquet files with an explicit schema."""
    return load(spark.read, path, schema, detect_format(path, file_format))


def load(
    reader: DataFrameReader | DataStreamReader,
    path: PathName,
    schema: StructType | str | None,
    file_format: str,
    **options: object,
) -> DataFrame:
    """Load files in the ``export`` format with a batch or streaming reader. Infer the schema if it is None."""
    reader = reader.format(file_format).options(**_READ_OPTIONS[file_format] | options)
    if schema is None or file_format != "csv":
        return reader.load(str(path), schema=schema)
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nested_columns = _get_nested_columns(declared_schema)
    flat_fields = [
        StructField(field.name, StringType()) if field.name in nested_columns else field
        for field in declared_schema
    ]
    df = reader.load(str(path), schema=StructType(flat_fields))
    return df.withColumns(
        {name: from_json(name, data_type) for name, data_type in nested_columns.items()}
    )


def _get_nested_columns(schema: StructType) -> dict[str, DataType]:
    nested_types = StructType | ArrayType | MapType
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, nested_types)
    }

import csv
import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import INF, NAN, frame, collect_sorted_tuples
from tradelake import TableExistsError
from tradelake.sources.files import detect_format, export

# Synthetic comment values that exercise quoting and escaping.
EDGE_CASE_STRINGS = [
    "",
    None,
    "NULL",
    " padded\t",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
]
EDGE_CASE_STRINGS += ["#x", "決済😀", "x" * 9_000]
EDGE_CASE_PRICES = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, NAN, INF, -INF, None]
EDGE_CASE_TIMES = [
    datetime(2025, 3, 9, 2, 30, 0, 123456),
    datetime.min,
    datetime.max,
    None,
]


@pytest.mark.parametrize("name", ["out.csv", "out.JSON", "out.pq"])
def test_export_round_trips_edge_case_values(spark, tmp_path, name):
    rows = [
        (
            text,
            n,
            EDGE_CASE_PRICES[n % len(EDGE_CASE_PRICES)],
            EDGE_CASE_TIMES[n % len(EDGE_CASE_TIMES)],
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    exported_df = export(
        frame(spark, "comment string, n int, price double, time timestamp_ntz", rows),
        tmp_path / name,
    )
    assert [repr(tuple(row)) for row in exported_df.orderBy("n").collect()] == list(
        map(repr, rows)
    )


def test_exports_are_readable_by_standard_parsers(spark, tmp_path):
    schema = "comment string, time timestamp_ntz, account struct<path: string, balance: double>"
    df = frame(
        spark, schema, [('say "hi",\nthen \\', EDGE_CASE_TIMES[0], {"path": "C:\\é"})]
    ).coalesce(1)
    for name in ("out.csv", "out.json"):
        export(df, tmp_path / name)
    with next(tmp_path.glob("out.csv/part-*")).open(
        newline="", encoding="utf-8"
    ) as file:
        (csv_record,) = csv.DictReader(file)
    json_record = json.loads(
        next(tmp_path.glob("out.json/part-*")).read_text(encoding="utf-8")
    )
    assert csv_record["account"] == '{"balance":null,"path":"C:\\\\é"}'
    assert json_record == {**csv_record, "account": json.loads(csv_record["account"])}
    assert (csv_record["comment"], datetime.fromisoformat(csv_record["time"])) == (
        'say "hi",\nthen \\',
        EDGE_CASE_TIMES[0],
    )


def test_format_is_inferred_from_extension_unless_specified():
    formats = [
        detect_format(f"s3a://bucket/a.b/out{suffix}")
        for suffix in (".CSV", ".json/", ".pq")
    ]
    assert formats == ["csv", "json", "parquet"]
    assert detect_format("out.csv", "Parquet") == "parquet"
    for path, file_format in (("out.txt", None), ("out", None), ("out.csv", "xml")):
        with pytest.raises(ValueError, match="unknown"):
            detect_format(path, file_format)


def test_existing_export_is_overwritten_only_on_success(spark, tmp_path):
    path = tmp_path / "out.parquet"
    original_df = export(spark.range(3), path)
    with pytest.raises(PySparkException):
        export(
            spark.range(3).select(
                raise_error("executor lost").cast("bigint").alias("id")
            ),
            path,
        )
    assert collect_sorted_tuples(spark.read.parquet(str(path))) == [(0,), (1,), (2,)]
    export(original_df.filter("id > 1"), path)
    assert collect_sorted_tuples(spark.read.parquet(str(path))) == [(2,)]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("mine")
    for path, file_format in ((tmp_path / "notes.csv", None), (tmp_path, "csv")):
        with pytest.raises(TableExistsError):
            export(spark.range(1), path, file_format)
    assert (tmp_path / "notes.csv").read_text() == "mine"

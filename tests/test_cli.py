import shlex

import pytest

from tests.support import assert_same_rows, collect_sorted_tuples
from tradelake.cli import main
from tradelake.jobs.publish import read_published
from tradelake.plans import ledger


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a CLI runner that replaces ``FEED`` with the sample feed path and ``OUT`` with a temporary directory."""

    def run_command(line: str) -> int:
        placeholder_paths = {"FEED": data_root / "sf0.001", "OUT": tmp_path}
        for placeholder, path in placeholder_paths.items():
            line = line.replace(placeholder, shlex.quote(str(path)))
        return main(shlex.split(line), spark)

    return run_command


def test_load_query_and_publish_a_store(spark, run, tmp_path, capsys):
    assert (
        run(
            "collect --feed FEED --store OUT/s --symbols ZORKEL --start 2025-03-03 --end 2025-03-07"
        )
        == 0
    )
    assert (
        run(
            "update --feed FEED --store OUT/s --symbols ZORKEL --end 2025-03-15 --no-with-catalog"
        )
        == 0
    )
    assert run("snapshot-symbols --feed FEED --store OUT/s") == 0
    assert run("record-snapshots --feed FEED --store OUT/s --records account") == 0
    assert run("compact --store OUT/s --table history_deals") == 0
    assert run("follow-snapshots --feed FEED --store OUT/s") == 0
    assert run("maintain --feed FEED --store OUT/s --stream latest_quotes") == 0
    assert (
        run(
            "export-table --store OUT/s --table rates --start 2025-03-04 --end 2025-03-05 --path OUT/day.csv"
        )
        == 0
    )
    assert run("gaps --store OUT/s --path OUT/gaps.json --min-gap 2") == 0
    assert (
        run(
            "query --store OUT/s --sql 'SELECT symbol FROM dashboard_trade_stats' --path OUT/stats.pq"
        )
        == 0
    )
    assert run("report series_overview --store OUT/s --path OUT/overview.csv") == 0
    assert run("backfill --feed FEED --store OUT/s --path OUT/backfill.csv") == 0
    assert run("publish --store OUT/s --target OUT/copy") == 0
    assert run("status --store OUT/s") == 0
    assert spark.read.parquet(f"{tmp_path}/stats.pq").collect() == [("ZORKEL",)]
    published = read_published(spark, tmp_path / "copy")
    assert {
        "rates",
        "history_deals",
        "account_snapshots",
        "latest_quotes",
    } <= published.keys()
    assert published["symbols"].count() > 1
    assert "last_success" in capsys.readouterr().out


def test_reports_are_exported_by_name(spark, run, data_root, tmp_path):
    assert run("report trade_stats --feed FEED --path OUT/stats.parquet") == 0
    expected = ledger.trade_stats(spark, data_root / "sf0.001").collect()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/stats.parquet").collect(), expected
    )


def test_report_accepts_parameters_as_cli_options(spark, run, tmp_path):
    options = "--symbols ZORKEL --timeframes m1 --count 2 --start-position 0"
    assert run(f"report latest_rates --feed FEED --path OUT/bars.pq {options}") == 0
    bars = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/bars.pq"), "symbol", "timeframe", "bar_position"
    )
    assert bars == [("ZORKEL", 1, 0), ("ZORKEL", 1, 1)]


@pytest.mark.parametrize(
    ("report", "option"),
    [("recent_deals", "--end"), ("close_positions_preview", "--group")],
)
def test_report_requires_explicit_date_or_group(run, capsys, report, option):
    with pytest.raises(SystemExit):
        run(f"report {report} --feed FEED --path OUT/a.csv")
    assert f"required: {option}" in capsys.readouterr().err


def test_lookups_and_history_are_exported(spark, run, tmp_path):
    assert (
        run("export-history --feed FEED --target OUT/history --datasets history_deals")
        == 0
    )
    assert (
        run(
            "lookup --feed OUT/history --searched history_deals --symbols ZORKEL --tickets 1 --path OUT/a.pq"
        )
        == 0
    )
    actual = set(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/a.pq"), "term", "dataset")
    )
    assert actual == {("ZORKEL", "history_deals"), ("1", "none")}


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (
            "export-rates --feed FEED --path OUT/a.csv --timeframe M7 --start 2025-03-03 --end 2025-03-04",
            "M7",
        ),
        (
            "export-ticks --feed FEED --path OUT/a.pq --start 2025-03-04 --end 2025-03-03",
            "lies after",
        ),
        ("export-deals --feed FEED --path OUT/a.xlsx", "unknown file extension"),
        (
            "export-orders --feed FEED --path OUT/a.csv --start 2025-03-03",
            "both a start and an end",
        ),
        ("preview-close --feed FEED --path OUT/a.csv", "by symbol, group or ticket"),
        ("gaps --store OUT/absent --path OUT/a.csv", "no table"),
        ("report series_overview --store OUT/absent --path OUT/a.csv", "no table"),
    ],
)
def test_invalid_input_prints_error_and_returns_exit_code_2(
    run, capsys, tmp_path, line, message
):
    assert run(line) == 2
    assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())

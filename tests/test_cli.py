"""Tests for the command-line interface."""

from decimal import Decimal

import pytest

from cohortkit import cli
from tests.support.releases import day, write_table

PAYROLL_ROWS = [
    dict(
        uid=uid, employer_id=employer, period_date=day("2020-01-31"), gross=Decimal(100)
    )
    for uid, employer in [(1, 7600001), (2, 5)]
]


def test_help_lists_every_entry_point(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in cli.discover_entry_points())


def test_query_loads_rules_file_and_saves_result(spark, release_of, tmp_path):
    rules_path = tmp_path / "rules.toml"
    output_path = str(tmp_path / "result")
    rules_path.write_text("employer_ids = [5]")
    release_dir = release_of(payroll=PAYROLL_ROWS)
    options = [
        "--release-dir",
        release_dir,
        "--rules",
        str(rules_path),
        "--save",
        output_path,
    ]
    cli.main(["payroll_tenure", *options], spark)
    assert [row.uid for row in spark.read.parquet(output_path).collect()] == [2]


def test_unknown_rule_is_named_in_error(tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("employer = 5")
    with pytest.raises(SystemExit):
        cli.main(
            [
                "payroll_tenure",
                "--release-dir",
                "x",
                "--rules",
                str(tmp_path / "rules.toml"),
            ]
        )
    assert "'employer'" in capsys.readouterr().err


def test_stream_processes_pending_files_and_prints_table(spark, area, tmp_path, capsys):
    write_table(tmp_path / "inbox" / "january.parquet", "payroll", PAYROLL_ROWS)
    options = ["--delivery-dir", str(tmp_path / "inbox"), "--output-dir", area.root]
    cli.main(["catch_up_employer_totals", *options], spark)
    assert "7600001" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", [name for name in cli.discover_entry_points() if "catch_up" in name]
)
def test_stream_without_input_files_returns_empty_table(
    spark, area, empty_dir, tmp_path, name
):
    (tmp_path / "inbox").mkdir()
    lookup_args = [empty_dir] if "agency" in name else []
    result_df = cli.discover_entry_points()[name](
        spark, str(tmp_path / "inbox"), area.root, *lookup_args
    )
    assert result_df.isEmpty()


@pytest.mark.parametrize(
    "command", ["confidential_output_release", "secondary_suppression"]
)
def test_disclosure_control_commands_require_seed(capsys, command):
    with pytest.raises(SystemExit):
        cli.main([command, "--release-dir", "x"])
    assert "required: --seed" in capsys.readouterr().err

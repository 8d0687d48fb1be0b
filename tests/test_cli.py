"""Tests for the command-line interface."""

import inspect

import pytest

from tapledger import cli
from tapledger.plans.run import Run
from tapledger.sources.keyed_table import KeyedTable
from tests.rows import make_invoice
from tests.support import create_df, collect_sorted_tuples


@pytest.fixture
def places(sample, tmp_path):
    return ["--input", sample.folder, "--warehouse", str(tmp_path)]


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_options_match_job_signature(name):
    command = cli.COMMANDS[name]
    inspect.signature(command.job).bind(
        "run", **{option.keyword: None for option in command.options}
    )


def test_help_includes_command_descriptions():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert "close-month Take a month from raw invoices" in help_text


@pytest.mark.parametrize(
    "arguments",
    [
        ["extract", "--month", "202213"],
        ["extract", "--month", "202212", "--feed", "fax"],
        ["extract", "--month", "202212", "--settings", "no such file"],
        ["services", "--month", "202209", "--stage", "mart", "--client", "nobody"],
        ["company-master", "--month", "202209", "202210"],
    ],
)
def test_invalid_arguments_exit_with_2_and_write_nothing(places, tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, *places])
    assert exc_info.value.code == 2
    assert not list(tmp_path.iterdir())


def test_rerunning_published_month_exits_with_1_without_replace_flag(places):
    command = ["price-bands", "--month", "202209", *places]
    assert [
        cli.main(command),
        cli.main(command),
        cli.main([*command, "--replace"]),
    ] == [0, 1, 0]


def test_failed_step_exits_with_1_and_prints_step_statuses(places, tmp_path, capsys):
    (tmp_path / "sheet.csv").write_text("clean_nm,item_sz,item\n")
    assert (
        cli.main(
            [
                "save-tags",
                "--month",
                "202210",
                "--sheet",
                str(tmp_path / "sheet.csv"),
                *places,
            ]
        )
        == 1
    )
    assert "skipped" in capsys.readouterr().out


def test_loads_settings_from_file(sample, places, tmp_path):
    (tmp_path / "settings.json").write_text('{"cohort_size": 2}')
    assert (
        cli.main(
            [
                "cohort",
                "--month",
                "202209",
                "--settings",
                str(tmp_path / "settings.json"),
                *places,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        Run(sample, str(tmp_path), "202209").read("cohort"), "place"
    ) == [(1,), (2,)]


def test_compare_reports_no_differences_for_identical_files(sample, places, tmp_path):
    file_args = ["--old", sample.path("menus"), "--new", sample.path("menus")]
    assert (
        cli.main(
            [
                "compare",
                "--month",
                "202209",
                "--name",
                "menus",
                "--key",
                "mn_id",
                *file_args,
                *places,
            ]
        )
        == 0
    )
    assert Run(sample, str(tmp_path), "202209").read("differences/menus").isEmpty()


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    create_df(spark, "invoice_lines", [make_invoice()]).write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        cli.main(
            [
                "stream-verdicts",
                "--inbox",
                str(tmp_path / "inbox"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        KeyedTable(spark, str(tmp_path / "out"), ["wr_dt", "sup_rgno"]).read(),
        "verdict",
    ) == [("ratio",)]

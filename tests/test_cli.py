"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tallyhouse import cli
from tallyhouse.plans.registry import JOBS
from tests.support import rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_as_job_arguments(shop, capsys):
    shop.add(products=[(1, "tent", 1, 1, "19.51")])
    assert cli.main(["products_above_price", shop.data_dir, "--threshold", "19.5"]) == 0
    assert "Products above 19.50: 1" in capsys.readouterr().out


def test_date_range_can_be_open_ended(shop, capsys):
    shop.add(sales_orders=[(1, 1, 1, 1, "2026-02-03")], order_items=[(1, 1, 1, 1, 5)])
    for options in ([], ["--end", "none"]):
        cli.main(["order_history_desc", shop.data_dir, *options])
        assert ("2026-02-03" in capsys.readouterr().out) == bool(options)


def test_output_table_can_be_exported(spark, shop, tmp_path):
    shop.add(stocks=[(1, 1, 0)])
    export_path = str(tmp_path / "export")
    cli.main(
        ["top_up_low_stock", shop.data_dir, "--out-dir", shop.out_dir, "--step", "3"]
    )
    cli.main(
        [
            "read_table",
            shop.out_dir,
            "--table=stocks",
            "--save-to",
            export_path,
            "--format=csv",
        ]
    )
    assert rows(spark.read.csv(export_path, header=True), "quantity") == [("6",)]


def test_rejected_operation_prints_error_and_exits_nonzero(shop, capsys):
    shop.add(categories=[(1, "used"), (2, "bare")], products=[(1, "tent", 1, 1)])
    command = ["delete_categories", shop.data_dir, "--out-dir", shop.out_dir]
    assert cli.main([*command, "--category-ids", "1", "2"]) == 1
    assert "Cannot delete category" in capsys.readouterr().err


def test_conflicting_options_print_error_and_exit_nonzero(shop, capsys):
    assert (
        cli.main(
            ["stock_transfer_plan", shop.data_dir, "--fill-to", "9", "--keep", "3"]
        )
        == 1
    )
    assert "cannot be filled" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        ["top_up_low_stock", "tables"],
        ["products_above_price", "tables", "--threshold", "much"],
        ["staff_bonus_period", "tables", "--start", "yesterday"],
    ],
)
def test_invalid_arguments_exit_before_spark_starts(command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command)
    assert exc_info.value.code == 2

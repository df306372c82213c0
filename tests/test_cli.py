from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.helpers import collect_rows
from venueloom.cli import build_parser, main
from venueloom.jobs import all_jobs
from venueloom.plans.reading_order import DISPLAY_ORDER, sort_for_display


def test_runs_job_with_options_and_saves_result(spark, messy, tmp_path):
    output_path = tmp_path / "result"
    main(
        [
            "calendar_completeness",
            messy,
            "--today=2025-10-03",
            "--horizon-days=0",
            f"--save={output_path}",
        ]
    )
    rows = pq.read_table(output_path).to_pylist()
    assert {(row["expected_days"], row["days_present"]) for row in rows} == {
        (1, 0),
        (1, 1),
    }


def test_prints_report_to_stdout(spark, messy, capsys):
    main(["veg_only_violations", messy, "--cities", "Bengaluru", "Nowhere"])
    stdout = capsys.readouterr().out
    assert "Bengaluru" in stdout and "Guruvayur" not in stdout


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["build_demand_calendar", "tables"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_now_defaults_to_current_time_and_can_be_overridden():
    start_time = datetime.now(UTC)
    parser = build_parser()
    assert parser.parse_args(["hold_outcomes", "tables"]).now >= start_time
    args = parser.parse_args(["hold_outcomes", "tables", "--now=2025-01-02T03:00"])
    assert args.now == datetime(2025, 1, 2, 3, tzinfo=UTC)


@pytest.mark.parametrize("name", DISPLAY_ORDER)
def test_reports_are_sorted_with_nulls_last(spark, messy, name):
    rows = collect_rows(sort_for_display(name, all_jobs()[name](spark, messy)))
    sort_keys = [
        [(row[column] is None, row[column]) for column in DISPLAY_ORDER[name]]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)

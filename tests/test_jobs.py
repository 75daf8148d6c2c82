import itertools
import os
import subprocess
import sys
from fractions import Fraction
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.types import StructType

import tallyrank
from tallyrank import cli
from tallyrank.jobs.custom import Job
from tallyrank.jobs.report import run_report
from tallyrank.jobs.top_n import run_top_n
from tallyrank.jobs.validate import (
    Counters,
    validate_and_write_batches,
    run_validate,
    write_strict_records,
    write_typed_records,
)
from tallyrank.plans.files import job_by_name, job_check_inputs
from tallyrank.plans.parsing import PARSE_MIN_FIELDS_SQL
from tallyrank.plans.quality import PARSE_METRICS_SQL
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.scratch import scratch_path
from tests.support import group_rows, make_lines_df, run_sql, table, read_part_lines
from tests.test_text_files import expected_ledger

# Synthetic input with several deliberately malformed lines.
DELIVERY_LINES = [
    *(
        "Oak,Big,2000000",
        "Oak,Twin b,+50",
        "Oak,Twin a,050",
        "Oak,Small,1",
        "Oak,Unknown,(X)",
    ),
    *("Elm,Edge,999999", "Elm, Spaced, 1000000", "", "Elm,Short"),
]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join(DELIVERY_LINES[::2]) + "\n")
    (input_dir / "b.csv").write_text("\n".join(DELIVERY_LINES[1::2]) + "\n")
    return str(input_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def read_sorted_lines(directory):
    return sorted(itertools.chain(*read_part_lines(directory)))


def test_validate_writes_normalized_records_and_returns_counters(spark, inbox, output):
    assert run_validate(spark, inbox, output) == Counters(2, 1, 7, 5)
    assert read_sorted_lines(output) == [
        "Elm,Edge,999999",
        "Oak,Big,2000000",
        "Oak,Small,1",
        "Oak,Twin a,50",
        "Oak,Twin b,50",
    ]


def test_validate_is_idempotent(spark, inbox, output):
    run_validate(spark, inbox, output)
    assert run_validate(spark, output, f"{output}-again") == Counters(0, 0, 5, 5)
    assert read_sorted_lines(f"{output}-again") == read_sorted_lines(output)


def test_report_shows_large_places_and_writes_top_two_ranks(
    spark, inbox, output, capsys
):
    run_report(spark, inbox, output)
    stdout = capsys.readouterr().out
    assert 0 < stdout.index("Big") < stdout.index("Spaced")
    assert "Edge" not in stdout
    (report,) = read_part_lines(output)
    assert report == [
        '"",N/A,0',
        "Elm,Spaced,1000000",
        "Elm,Edge,999999",
        "Oak,Big,2000000",
        "Oak,Twin a,50",
        "Oak,Twin b,50",
    ]
    assert spark.sql("SELECT count(*) FROM population").first()[0] == len(
        DELIVERY_LINES
    )


def test_report_previews_twenty_places_even_from_one_state(
    spark, tmp_path, output, capsys
):
    (tmp_path / "in.csv").write_text(
        "".join(f"A,p{i},{2_000_000 - i}\n" for i in range(30))
    )
    run_report(spark, str(tmp_path / "in.csv"), output)
    stdout = capsys.readouterr().out
    assert "p19" in stdout
    assert "p20" not in stdout


def test_top_n_writes_each_state_by_descending_population(spark, inbox, output):
    run_top_n(spark, inbox, output, top_count=2)
    assert read_part_lines(output) == [
        ["Elm, Edge, 999999", "Elm,  Spaced, 0", "Oak, Big, 2000000", "Oak, Twin a, 50"]
    ]


@pytest.mark.parametrize("job", [run_validate, run_report, run_top_n])
def test_jobs_raise_if_output_exists(spark, inbox, job):
    with pytest.raises(FileExistsError):
        job(spark, inbox, inbox)
    assert sorted(path.name for path in Path(inbox).iterdir()) == ["a.csv", "b.csv"]


def test_strict_quarantine_preserves_raw_lines(spark, output):
    lines_df = make_lines_df(spark, ["A,x,1", " A,x\t", "", "A,x,y "])
    records_df, quarantine_df = write_strict_records(lines_df, output)
    assert records_df.collect() == [(0, "A", "x", 1)]
    assert sorted(quarantine_df.collect()) == [
        (1, "format_error", " A,x\t"),
        (3, "number_error", "A,x,y "),
    ]


def test_rows_failing_schema_validation_are_quarantined(spark, output):
    df = table(
        spark, "row_id int, field_values array<string>", [(1, ["5"]), (2, ["x"])]
    )
    valid_df, quarantine_df = write_typed_records(
        df, StructType.fromDDL("n int"), output
    )
    assert valid_df.collect() == [(1, 5)]
    assert quarantine_df.collect() == [(2, "n is not a int", ["x"])]


def test_batch_validation_quarantines_entire_failed_batches(spark, either_join, output):
    batches = {1: ["A,x,1", "A,y,2", "bad", ""], 2: ["B,x,3", " bad ", ""], 3: [""]}
    rows = [(batch_id, line) for batch_id, lines in batches.items() for line in lines]
    rows = [(line_id, *row) for line_id, row in enumerate(rows)]
    lines_df = table(spark, "line_id int, batch_id int, line string", rows)

    batch_status_df = validate_and_write_batches(
        lines_df, output, max_error_share=Fraction(1, 3)
    )
    assert dict(batch_status_df.select("batch_id", "accepted").collect()) == {
        1: True,
        2: False,
        3: False,
    }
    records_df = spark.read.parquet(f"{output}/table=records")
    assert sorted(records_df.select("line_id", "population").collect()) == [
        (0, 1),
        (1, 2),
    ]
    quarantine_df = spark.read.parquet(f"{output}/table=quarantine")
    assert sorted(quarantine_df.select(lines_df.columns).collect()) == rows[4:]


@pytest.mark.parametrize(
    ("job", "lines"),
    [("validate", 5), ("simple", 5), ("report", 6), ("spark", 6), ("sort", 7)],
)
def test_cli_selects_job_from_first_argument(spark, inbox, output, job, lines):
    cli.run([job, "-i", inbox, "-o", output], spark)
    assert len(read_sorted_lines(output)) == lines


def test_cli_load_is_idempotent(spark, inbox, output, capsys):
    for _ in range(2):
        cli.run(["load", "-i", inbox, "-o", output], spark)
    assert capsys.readouterr().out.splitlines() == ["loaded 2 files", "loaded 0 files"]


def test_cli_runs_predefined_query(spark, sample_dir, output):
    cli.run(["query", "quality.count_rows", "-i", sample_dir, "-o", output], spark)
    assert spark.read.parquet(output).count() == 9


@pytest.mark.parametrize(
    "arguments",
    [
        ["shuffle"],
        ["sort", "-x", "1"],
        ["sort", "-t", "0"],
        ["report", "-p", "2"],
        ["query", "state_summary"],
        ["query", "reports.read_table"],
        ["sort", "-m", "yarn"],
        ["sort", "-n", "another name"],
        ["sort", "-i", "a,,b"],
        ["no.such.Job"],
        ["tallyrank.jobs.custom.Job"],
        ["tallyrank.jobs.validate.run_validate"],
        ["tallyrank.examples.size_classes.SizeClasses", "--bounds", "few"],
    ],
    ids=" ".join,
)
def test_cli_rejects_invalid_arguments_without_writing_output(
    spark, inbox, output, capsys, arguments
):
    with pytest.raises(SystemExit) as exc_info:
        cli.run([*arguments, "-i", inbox, "-o", output], spark)
    assert exc_info.value.code == 2
    assert "error" in capsys.readouterr().err
    assert not Path(output).exists()


def test_cli_creates_spark_session(inbox, output):
    flags = ["-i", inbox, "-o", output, "-m", "local[2]", "-n", "nightly check"]
    result = subprocess.run(
        [sys.executable, "-m", "tallyrank", "validate", *flags],
        cwd=Path(tallyrank.__file__).parents[1],
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
        },
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert (
        "numberFormatExceptions: 2; formatErrors: 1; successfulRecords: 7"
        in result.stdout
    )


def test_new_session_uses_master_and_app_name_flags(monkeypatch):
    session = mock.MagicMock(**{"getActiveSession.return_value": None})
    monkeypatch.setattr(cli, "SparkSession", session)
    monkeypatch.setattr(cli, "run_validate", mock.Mock())
    cli.run(["validate", "-i", "in", "-m", "local[2]", "-n", "nightly check"])
    session.builder.appName.assert_called_once_with("nightly check")
    session.builder.appName().master.assert_called_once_with("local[2]")


def test_validate_reads_all_inputs_without_output_path(spark, inbox, capsys):
    inputs = f"{inbox},{inbox}/{{a,b}}.csv,{inbox}/a.csv,{inbox}/b*"
    assert cli.run(["validate", "-i", inputs], spark) == Counters(6, 3, 21, 15)
    expected_stdout = (
        "numberFormatExceptions: 6; formatErrors: 3; successfulRecords: 21\n"
    )
    assert capsys.readouterr().out == expected_stdout
    assert [path.name for path in Path(inbox).parent.iterdir()] == ["in"]


@pytest.mark.parametrize(("job", "lines"), [("report", 12), ("sort", 9)])
def test_report_and_sort_accept_multiple_inputs(spark, inbox, output, job, lines):
    cli.run([job, "-i", f"{inbox},{inbox}", "-o", output], spark)
    assert len(read_sorted_lines(output)) == lines


@pytest.mark.parametrize("missing", ["absent", "*.tsv"])
def test_unmatched_input_path_raises(spark, inbox, output, missing):
    with pytest.raises(FileNotFoundError, match="matches nothing"):
        cli.run(["validate", "-i", f"{inbox},{inbox}/{missing}", "-o", output], spark)
    assert not Path(output).exists()


def test_job_check_inputs_sums_counters_across_inputs(spark, data_dir):
    ((number_errors, format_errors, _, valid_count),) = run_sql(
        data_dir, PARSE_METRICS_SQL
    )[1]
    _, files = run_sql(data_dir, "SELECT file_name, file_bytes FROM population_files")
    counts = [
        (valid_count, format_errors, number_errors),
        *[entry[1:] for entry in expected_ledger(files)],
    ]
    valid_count, format_errors, number_errors = map(sum, zip(*counts))
    expected = (number_errors, format_errors, valid_count + number_errors)
    summary = str(Counters(*expected, valid_count))
    assert job_check_inputs(spark, data_dir).collect() == [(*expected, summary)]


class Echo(Job):
    runs = []

    def run(self, spark):
        self.runs.append(self.arguments)


def test_custom_job_runs_once_with_unmodified_arguments(spark):
    cli.run([f"{__name__}.Echo", "-m", "--", "a, b", "-h"], spark)
    assert Echo.runs == [["-m", "--", "a, b", "-h"]]


def test_report_leaves_no_scratch_tables(spark, inbox, output):
    scratch_dir = HadoopPath(spark, scratch_path(spark, "any").rpartition("/")[0])
    tables_before = scratch_dir.names("[^/,]+")
    run_report(spark, inbox, output)
    assert scratch_dir.names("[^/,]+") == tables_before


def test_job_by_name_writes_top_100_per_state_in_eight_files(spark, data_dir):
    written_by_state = group_rows(
        job_by_name(spark, data_dir).orderBy("pos").collect(), lambda row: row.state
    )
    parsed_by_state = group_rows(
        run_sql(data_dir, PARSE_MIN_FIELDS_SQL)[1], lambda row: row[1]
    )
    assert written_by_state.keys() == parsed_by_state.keys()
    for state, rows in written_by_state.items():
        top_rows = sorted(parsed_by_state[state], key=lambda row: (-row[3], row[2]))[
            :100
        ]
        assert [row[1:4] for row in rows] == [
            (pos, *r[2:]) for pos, r in enumerate(top_rows, 1)
        ]
        assert len({row.file_no for row in rows}) == 1
        assert 0 <= rows[0].file_no < 8

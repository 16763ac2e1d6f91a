import pytest

from shoal.cli import build_parser, get_jobs, main
from shoal.sources.store import Store
from tests.support.tables import SAMPLE_TABLES, write_tables


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())


def test_keyword_arguments_become_options():
    args = build_parser().parse_args(
        "segment-products-by-year --input a --output b --years 2023 2024".split()
    )
    assert args.years == [2023, 2024]


def test_job_uses_cli_arguments(spark, tmp_path):
    input_dir = write_tables(tmp_path, **SAMPLE_TABLES)
    output_dir = str(tmp_path / "output")
    assert (
        main(
            [
                "segment-suppliers",
                "--input",
                input_dir,
                "--output",
                output_dir,
                "--eps",
                "0.5",
                "--min-samples",
                "1",
            ]
        )
        == 0
    )
    expected_details = {
        "n_entities": 3,
        "n_clusters": 3,
        "n_outliers": 0,
        "min_samples": 1,
        "eps": 0.5,
        "method": "given",
    }
    assert Store(spark, output_dir).details == expected_details


def test_query_job_publishes_result(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, **SAMPLE_TABLES)
    output_dir = str(tmp_path / "output")
    assert (
        main(
            [
                "country-features",
                "--input",
                input_dir,
                "--output",
                output_dir,
                "--show",
                "5",
            ]
        )
        == 0
    )
    assert Store(spark, output_dir).read("result").count() == 2
    assert "45.6" in capsys.readouterr().out


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, **SAMPLE_TABLES)
    output_dir = str(tmp_path / "output")
    assert (
        main(["segment-countries", "--input", input_dir, "--output", output_dir]) == 1
    )
    assert "At least 3 rows of country" in capsys.readouterr().err
    assert Store(spark, output_dir).version == 0

from pathlib import Path

import pytest

from modelyard import cli
from modelyard.sources.tables import Table


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "data_dir" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job for job in cli.JOBS if f"| `{job}` |" not in readme] == []


def test_option_types_match_job_parameters():
    args = "tumor_sweep_and_track data --estimators 8 16 --learning-rates 0.5 --experiment x"
    options = cli.build_parser().parse_args(args.split())
    assert (options.estimators, options.learning_rates) == ([8, 16], [0.5])
    assert (options.experiment, options.max_depths, options.output_dir) == (
        "x",
        (3, 7),
        None,
    )


def test_streaming_job_accepts_trigger_options(small, out, capsys):
    assert (
        cli.main(["stream_split", small, "--output-dir", out, "--files-per-batch", "1"])
        == 0
    )
    assert "sample_id" in capsys.readouterr().out


def test_blocked_release_exits_with_check_failed(small):
    assert (
        cli.main(["wine_release_and_serve", small, "--threshold", "1.01"])
        == cli.CHECK_FAILED
    )


@pytest.mark.parametrize(
    ("job", "option", "value"),
    [
        ("housing_score_saved_version", "--version", "v7.7"),
        ("tumor_spot_check", "--run-id", "v7.7"),
    ],
)
def test_unknown_model_or_version_reports_bad_input(small, capsys, job, option, value):
    assert cli.main([job, small, option, value]) == cli.BAD_INPUT
    assert value in capsys.readouterr().err

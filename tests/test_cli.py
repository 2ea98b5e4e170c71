import pytest

from barcast import cli


def parse_cli_args(*arguments):
    return vars(cli.build_parser().parse_args(arguments))


def test_options_use_job_parameter_types_and_defaults():
    options = parse_cli_args(
        "training_run",
        "in",
        "--run-id",
        "7",
        "--symbols",
        "A",
        "B",
        "--start",
        "2010-01-01",
    )
    assert (options["run_id"], options["symbols"], options["start"]) == (
        7,
        ["A", "B"],
        "2010-01-01",
    )
    assert (options["end"], options["out_dir"]) == ("2022-12-31", None)
    assert (
        parse_cli_args("retrain_run", "in", "--wait-seconds", "none")["wait_seconds"]
        is None
    )
    assert (
        parse_cli_args("stream_tick_bars", "in", "--continuous")["continuous"] is True
    )


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "in"], ["lag_windows", "in", "--length", "long"], []]
)
def test_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_prints_job_result(spark, awkward_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["--show", "2", "multi_step_forecast", awkward_dir, "--steps", "3"])
    stdout = capsys.readouterr().out
    assert "origin_time" in stdout and "top 2 rows" in stdout

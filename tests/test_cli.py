import inspect

import pytest

from reelcast import cli
from reelcast.models.families import SVR
from reelcast.options import FULL, Options
from reelcast.sources.store import Store


def test_job_runs_with_per_table_paths(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "kfold_hashed",
            "--table",
            f"films_train={odd_dir}/films_train.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    store = Store(spark, str(tmp_path))
    assert (
        store.read("kfold_hashed_result").count() == store.read("folds").count() == 300
    )
    assert store.current("kfold_hashed_result").path in capsys.readouterr().out


def test_options_default_to_full_and_flags_override_them(spark, tmp_path, monkeypatch):
    received = []

    def job(spark, data_dir, options, family=None):
        """Record the options and model family passed by the CLI."""
        received.append((options, family))
        return spark.range(1)

    monkeypatch.setitem(cli.JOBS, "job", job)
    for flags in ([], ["--patience", "7", "--no-impute-from-peers", "--family", "svr"]):
        cli.main(["job", "--data", "unused", "--output", str(tmp_path), *flags])
    assert received == [
        (FULL, None),
        (Options(patience=7, impute_from_peers=False), SVR),
    ]


def test_all_jobs_default_to_full_options():
    parameters = [
        inspect.signature(job).parameters.get("options") for job in cli.JOBS.values()
    ]
    assert {parameter.default for parameter in parameters if parameter} == {FULL}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["name_counts", "--data", "nowhere"],
            "found nothing at nowhere/films_train.parquet",
        ),
        (
            ["kfold_hashed", "--table", "films_train=nowhere.csv"],
            "found nothing at nowhere.csv",
        ),
        (
            ["kfold_hashed", "--table", "films_test=x"],
            "no location was given for films_train",
        ),
        (
            ["name_counts", "--data", "x", "--patience", "3"],
            "takes no modelling options",
        ),
        (["predict_revenue", "--data", "x", "--patience", "0"], "must be at least 1"),
        (
            ["predict_revenue", "--data", "x", "--stack-rounds", "9"],
            "must be at least 10",
        ),
        (
            ["predict_revenue", "--data", "x", "--round-limit", "500"],
            "patience must be below round_limit",
        ),
        (
            ["predict_revenue", "--data", "x", "--first-hidden-year", "2000"],
            "takes no --first-hidden-year",
        ),
        (["predict_revenue", "--table", "movies=x"], "expected NAME=PATH"),
    ],
)
def test_invalid_arguments_exit_with_clear_error(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--output", str(tmp_path)])
    assert message in capsys.readouterr().err

import pandas as pd
import pytest

from riskloom import cli


def test_all_jobs_are_listed_in_help_and_documented(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.all_jobs().items()
    )


def test_options_match_job_parameters():
    argv = ["train_select_register", "in", "--target", "bad", "--grids", '{"tree": {}}']
    options = cli.build_parser().parse_args(argv)
    assert (options.target, options.grids, options.output_dir) == (
        "bad",
        {"tree": {}},
        None,
    )
    assert cli.build_parser().parse_args([*argv, "--exclude", "a", "b"]).exclude == [
        "a",
        "b",
    ]
    assert (
        cli.build_parser().parse_args(["parse_partner_feed", "in", "--strict"]).strict
    )


def test_job_applies_spark_conf_and_writes_result(spark, small_dir, tmp_path):
    options = [
        "--count",
        "3",
        "--conf",
        "team.note=a=b",
        "--result",
        str(tmp_path / "top"),
    ]
    cli.main(["top_customers", small_dir, *options])
    assert spark.conf.get("team.note") == "a=b"
    assert pd.read_parquet(tmp_path / "top")["customer_rank"].tolist() == [1, 2, 3]

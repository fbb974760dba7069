"""Test the command-line interface."""

import pytest

from quaybook.cli import main
from quaybook.jobs import JOBS
from tests.support import values


def test_runs_job_with_options_and_writes_output(spark, data_folder, tmp_path):
    output = str(tmp_path / "top")
    source = str(data_folder / "sf0.001")
    main(
        [
            "top_creditors_by_charge_group",
            "--source",
            source,
            "--set",
            "top=2",
            "--output",
            output,
        ]
    )
    assert set(values(spark.read.parquet(output), "position")) == {1, 2}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_unknown_option_error_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        main(["consol_main_transport", "--source", "anywhere", "--set", "land=MY"])
    assert "no option land; it takes: country" in capsys.readouterr().err

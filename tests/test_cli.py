"""The command-line runner finds every job taking a session and a data folder."""

import inspect

from tidyline.__main__ import main


def test_list_prints_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "refine_titles" in out and "split_characters" in out


def test_running_a_job_prints_its_rows(spark, tiny_dir, capsys):
    main(["actors_of_height", tiny_dir, "--rows", "3"])
    assert "Height_in_cm_" in capsys.readouterr().out

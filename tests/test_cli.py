"""The command-line runner."""

from __future__ import annotations

import pytest

from gridshare.__main__ import main
from gridshare.jobs import JOBS


def test_lists_jobs(capsys):
    main(["--list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])


def test_writes_a_job_result(spark, small_dir, workdir):
    out = f"{workdir}/date_bounds"
    main(["date_bounds", small_dir, "--out", out, "--no-stop"])
    row = spark.read.parquet(out).first()
    assert row["min_day"] <= row["max_day"]

"""The command line lists every job with a one-line description and runs one."""

from __future__ import annotations

from pulseboard.__main__ import main
from pulseboard.plans.catalog import JOBS

from conftest import SF


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [ln.split(":", 1)[0] for ln in lines] == sorted(JOBS)
    assert all(ln.split(":", 1)[1].strip() for ln in lines)


def test_runs_a_job_with_parameters(spark, capsys, tmp_path):
    out = tmp_path / "mau"
    assert main(["active_users_by_channel", SF, "--param", "grain=week", "--out", str(out)]) == 0
    df = spark.read.parquet(str(out))
    assert df.columns == ["period", "channel", "active_users"]
    assert df.where("channel = 'all'").count() > 50

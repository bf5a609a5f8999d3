import gzip
import json
import os
import subprocess
import sys

from hourlake.__main__ import main
from hourlake.session import local_path, new_work_dir
from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_report_command_prints_rows():
    env = dict(os.environ, PYTHONPATH=ROOT,
               PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    out = subprocess.run(
        [sys.executable, "-m", "hourlake", "report", "hourly_report", "--tables", data_dir("sf0.001")],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600, check=True,
    ).stdout
    rows = [json.loads(line) for line in out.splitlines() if line.startswith("{")]
    assert rows and set(rows[0]) == {"hour_of_day", "total_events", "pr_events", "issue_events",
                                     "issue_comment_events", "pr_review_comment_events"}


def test_steps_run_alone(spark, capsys):
    host, lake, tables = (new_work_dir(spark, name) for name in ("host", "lake", "cli-tables"))
    # One event made up for this test.
    event = {"id": "1", "type": "IssuesEvent", "repo": {"name": "a/x"}, "actor": {"login": "ann"},
             "created_at": "2026-01-02T01:30:00Z"}
    with gzip.open(os.path.join(local_path(host), "2026-01-02-1.json.gz"), "wt") as fh:
        fh.write(json.dumps(event) + "\n")
    spark.sql(f"CREATE DATABASE hl_cli LOCATION '{tables}'")
    days = ["--start", "2026-01-02", "--end", "2026-01-02"]

    main(["land", "--base-url", "file://" + local_path(host), "--lake", lake, *days])
    assert json.loads(capsys.readouterr().out) == {"uploaded": 1, "not_found": 23}
    main(["stage", "--lake", lake, "--table", "hl_cli.events", *days])
    assert json.loads(capsys.readouterr().out)["batch_rows"] == 1
    main(["publish", "--table", "hl_cli.events"])
    hourly = json.loads(capsys.readouterr().out)[1]
    assert [(r.hour_of_day, r.total_events) for r in spark.table(hourly).collect() if r.total_events] == [(1, 1)]

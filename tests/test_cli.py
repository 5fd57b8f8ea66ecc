"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from qualivault.__main__ import job_names


def test_job_list_holds_the_reports():
    names = job_names()
    for n in ["quality_features", "batch_fact", "run_full_refresh", "kpi_summary"]:
        assert n in names
    assert "feeds_of" not in names and "context" not in names


def test_runs_a_job(sf0001):
    out = subprocess.run([sys.executable, "-m", "qualivault", "delivery_metrics", sf0001, "--show", "2",
                          "--master", "local[2]"], capture_output=True, text=True, timeout=600,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ON_TIME_RATE_PCT" in out.stdout

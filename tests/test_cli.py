"""The command-line runner."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "lensfold", *args], capture_output=True, text=True,
                          env=env, timeout=600)


def test_lists_jobs():
    out = run("--list")
    assert out.returncode == 0 and "annotate_latest" in out.stdout.split()


def test_runs_a_job_into_a_new_folder(sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "latest_change")
    out = run("latest_change", sf001, "--out", target, "--master", "local[2]")
    assert out.returncode == 0, out.stderr[-2000:]
    assert pq.read_table(target).num_rows > 0
    again = run("latest_change", sf001, "--out", target, "--master", "local[2]")
    assert again.returncode != 0  # an existing folder is never replaced

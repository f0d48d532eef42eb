"""The command-line runner prints a job's rows."""

from __future__ import annotations

import os
import subprocess
import sys


def test_cli_runs_a_job():
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "starloom", "table_shape", tables, "--show", "1"],
                         cwd=repo, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "row_count" in out.stdout and "column_count" in out.stdout

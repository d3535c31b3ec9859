"""Helper for running a Python snippet in a subprocess with its own Spark session."""

import subprocess
import sys
import textwrap
from pathlib import Path

_SESSION_SETUP_TEMPLATE = """
from pyspark.sql import SparkSession
settings = {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"}}
spark = SparkSession.builder.master({master!r}).config(map=settings).getOrCreate()
"""


def run_in_new_session(script: str, master: str = "local[2]") -> str:
    """Run the script and return its stdout. The session is available as ``spark``; the library is not pre-imported."""
    command = [
        sys.executable,
        "-c",
        _SESSION_SETUP_TEMPLATE.format(master=master) + textwrap.dedent(script),
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    return result.stdout

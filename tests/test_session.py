"""Intermediate tables and what is left of them."""

from __future__ import annotations

import os
import subprocess
import sys
import time

APPLICATION = """
import os, sys
from tallyloom.session import build_session, stored

spark = build_session("local[1]", conf={"spark.checkpoint.dir": sys.argv[1]})
table = stored(spark.range(5), "numbers")
assert table.count() == 5
assert [name for _, names, _ in os.walk(sys.argv[1]) for name in names if "numbers" in name]
spark.stop()
"""


def test_intermediate_tables_are_removed_when_the_application_ends(scratch):
    kept = f"{scratch}/own.txt"
    with open(kept, "w") as file:
        file.write("not made by the application")
    subprocess.run([sys.executable, "-c", APPLICATION, scratch], check=True, timeout=120)
    for _ in range(50):  # the JVM ends shortly after Python
        left = [name for _, names, files in os.walk(scratch) for name in names + files
                if "numbers" in name or name.endswith(".parquet")]
        if not left:
            break
        time.sleep(0.2)
    assert left == [] and os.path.exists(kept)

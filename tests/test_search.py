"""The stored word index."""

from __future__ import annotations

import math
import pathlib

from tallyloom.plans.search import find_word, read_index, search_index, write_index
from tests.conftest import lines_df


def test_a_lookup_reads_only_its_folder(spark, scratch):
    lines = [("a.txt", i, f"word{i} common word{i}") for i in range(200)]
    lines += [("b.txt", 1, "common"), ("b.txt", 1, "common"), ("c.txt", 1, " ")]
    path = pathlib.Path(scratch) / "index"
    write_index(search_index(lines_df(spark, lines)), str(path))
    assert read_index(spark, str(path)).count() == 202
    assert find_word(spark, str(path), "Common").count() == 0
    holds_word = {f.parent for f in path.rglob("*.parquet")
                  if spark.read.parquet(str(f)).where("word = 'word7'").count()}
    assert len(holds_word) == 1
    # Spoil every other folder: a lookup that opened one of their files would fail.
    spoilt = [f for f in path.rglob("*.parquet") if f.parent not in holds_word]
    assert len(spoilt) > 50
    for file in spoilt:
        file.write_text("not a table")
        file.with_name(f".{file.name}.crc").unlink()
    row, = find_word(spark, str(path), "word7").collect()
    assert tuple(row)[:3] == ("a.txt", 2, [7]) and math.isclose(row.weight, 2 * math.log(3))

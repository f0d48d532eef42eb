"""Loads replace outputs whole: a failed validation keeps the earlier conformed
tables, and a second export run replaces all four tables with the same ids."""

from __future__ import annotations

import os
import tempfile
from test_golden_feed import FIRST, SECOND

from starloom.plans.export import STAR_TABLES, export_star
from starloom.plans.feed import clean, read_feed_csv
from starloom.sources import publish


def test_export_rerun_replaces_all_tables_with_same_ids(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    paths = []
    for name, text in (("feed_test.csv", FIRST), ("feed_train.csv", SECOND)):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths.append(path)
    cleaned = clean(read_feed_csv(spark, paths))
    root = os.path.join(folder, "star")
    one = {n: sorted(map(tuple, df.collect()), key=str) for n, df in export_star(cleaned, root)[0].items()}
    first_commit = publish.current_record(spark, root, "transactions")["commit_id"]
    two = {n: sorted(map(tuple, df.collect()), key=str) for n, df in export_star(cleaned, root)[0].items()}
    assert one == two
    commits = {publish.current_record(spark, root, n)["commit_id"] for n in STAR_TABLES}
    assert len(commits) == 1 and commits != {first_commit}

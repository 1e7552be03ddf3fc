"""Shared lines against the same rule in SQL and against a loop over all documents."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import queries
from sensorlake.llm.repeated_lines import REPEATED_LINES_SQL, LineRuns, drop_repeated_lines, long_lines

LONG = "A line with more than forty characters, number "


def test_equals_the_stated_sql(spark, data_dir):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'")
    found = queries.documents_without_repeated_lines(spark, data_dir).collect()
    assert sorted(map(tuple, found)) == sorted(duckdb.sql(REPEATED_LINES_SQL).fetchall())


def kept_lines(rows):
    strip = " \t\n\x0b\x0c\r"
    key = lambda line: line.strip(strip).lower()
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 40:
                holders[key(line)].add(doc)
    shared = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    return [(doc, "\n".join(x for x in (text or "").split("\n") if shared.get(key(x), doc) == doc)) for doc, text in rows]


@pytest.mark.parametrize("batches", [1, 7])
def test_odd_rows(spark, batches):
    rows = [(i, "\n".join(f" {LONG}{k}\r" for k in range(i % 9)) + "\nown") for i in range(30)]
    rows += [(50, f"{LONG}1\n{LONG.upper()}1\n\n{LONG}1"), (None, f"{LONG}1\nx"), (None, None), (51, ""), (52, "\n"), (52, f"{LONG}2\na"), (52, f"b\n{LONG}2")]
    rows += [(60, "same row\n" + LONG)] * 9 + [(70, "z" * 300000 + "\n" + f"{LONG}3\n" * 2000)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, dropped int")
    found = drop_repeated_lines(spark, docs, batches=batches).collect()
    by_id = lambda pairs: sorted(pairs, key=lambda x: (x[0] is None, x[0] or 0, x[1]))
    assert by_id((r.doc_id, r.kept) for r in found) == by_id(kept_lines(rows))
    assert all(r.n_lines - r.n_dropped == (len(r.kept.split("\n")) if r.n_lines > r.n_dropped else 0) for r in found)
    assert drop_repeated_lines(spark, docs.where(F.lit(False))).count() == 0


def test_a_batch_that_comes_again_adds_nothing(spark):
    docs = spark.createDataFrame([(i, LONG + str(i % 3)) for i in range(20)], "doc_id long, text string")
    runs = LineRuns(spark, runs_per_level=2)
    for k in (0, 1, 0, 1, 2, 3, 2, 0):
        runs.add(long_lines(docs.where(F.col("doc_id") % 4 == k), 40))
    shared = sorted((r.documents, r.latest) for r in runs.shared_lines(1).collect())
    assert sum(len(level) for level in runs.levels) < 8
    runs.drop()
    assert shared == [(6, 17), (7, 18), (7, 19)]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(runs.name)]

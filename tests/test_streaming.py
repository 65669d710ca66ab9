"""Streams fed a shuffled table in several files, stopped and restarted, against batch results."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from quarry.streaming import panel as panel_stream
from tests.compare import assert_same_rows, duck_rows


def _split(table_file: str, parts: int, seed: int = 7) -> list[str]:
    table = pq.read_table(table_file)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    folder = tempfile.mkdtemp(prefix="quarry-split-")
    files = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _run_in_two_phases(run, table_file: str, parts: int = 6):
    files = _split(table_file, parts)
    inbox = tempfile.mkdtemp(prefix="quarry-inbox-")
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-stream-"), "out")
    for f in files[: parts // 2]:
        shutil.copy(f, inbox)
    run(inbox, out)
    for f in files[parts // 2 :]:
        shutil.copy(f, inbox)
    return run(inbox, out)


LATEST = """
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_reports) WHERE rn = 1)
"""


def test_revisions_stream(spark, sf001):
    got = _run_in_two_phases(
        lambda src, out: panel_stream.revisions_stream(spark, src, out, files_per_batch=2),
        os.path.join(sf001, "case_reports.parquet"),
    )
    _, expected = duck_rows(sf001, LATEST + "SELECT * FROM latest")
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_daily_global_stream(spark, sf001):
    got = _run_in_two_phases(
        lambda src, out: panel_stream.daily_global_stream(spark, src, out, files_per_batch=2),
        os.path.join(sf001, "case_reports.parquet"),
    )
    _, expected = duck_rows(sf001, panel_stream.DAILY_GLOBAL_SQL)
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_vaccination_totals_stream(spark, sf001):
    got = _run_in_two_phases(
        lambda src, out: panel_stream.vaccination_totals_stream(spark, src, out, files_per_batch=2),
        os.path.join(sf001, "vaccination_reports.parquet"),
    )
    _, expected = duck_rows(
        sf001,
        """WITH d AS (SELECT DISTINCT location, date, new_vaccinations FROM vaccination_reports)
           SELECT location, CAST(SUM(CASE WHEN regexp_full_match(new_vaccinations, '-?[0-9]+')
                  THEN TRY_CAST(new_vaccinations AS BIGINT) END) AS BIGINT), COUNT(*), MAX(date)
           FROM d GROUP BY location""",
    )
    assert_same_rows([tuple(r) for r in got.collect()], expected)

"""Each job against an independent DuckDB statement of its result.

The SQL constants beside each job state what the job returns in a second
dialect; running both over the same Parquet tables (including the odd
copy with nulls and repeated keys) checks the Spark plan row for row.
"""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest

from result_rows import normalize
from topicsift.plans import classify, cleaning, collection, daily, tokens, topics

MODULES = (classify, cleaning, collection, daily, tokens, topics)

PAIRS = sorted(
    (name[:-4].lower(), module)
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
)


def _plain(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return normalize(value)


def _bag(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for file in os.listdir(odd_dir):
        if file.endswith(".parquet"):
            con.sql(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{odd_dir}/{file}')")
    yield con
    con.close()


@pytest.mark.parametrize("job,module", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, odd_dir, duck, job, module):
    result = getattr(module, job)(spark, odd_dir)
    expected = duck.sql(getattr(module, job.upper() + "_SQL"))
    assert result.columns == expected.columns
    assert _bag(result.collect()) == _bag(expected.fetchall())

"""Every query with a reference SQL statement agrees with DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

import oracle
from seqtab.plans import sequencing, tabular

CASES = [(mod, name) for mod in (sequencing, tabular)
         for name in dir(mod) if name.endswith("_SQL") and not name.startswith("_")
         and callable(getattr(mod, name[:-4].lower(), None))]

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("mod,sql_name", CASES, ids=[c[1][:-4].lower() for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, mod, sql_name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} absent")
    query = getattr(mod, sql_name[:-4].lower())
    df = query(spark, folder)
    oracle.assert_matches(df, oracle.duck(folder), getattr(mod, sql_name))

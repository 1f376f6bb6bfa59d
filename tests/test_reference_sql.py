"""Every query with reference SQL matches it on the sf0.01 tables and on the odd-rows copy."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import fjord.queries as package
from fjord.queries import delivery, incremental, streams, subscriber
from tests.compare import assert_same
from tests.conftest import data_root

SQL_DIR = Path(package.__file__).parent / "sql"
MODULES = (subscriber, delivery, incremental, streams)


def query_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    result = query_function(name)(spark, data_dir)
    assert_same(result, sql, data_dir)

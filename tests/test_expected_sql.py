"""Every job that has expected-result SQL returns what the SQL returns, on the regular
tables and on the small table set with nulls, repeated rows and repeated keys."""

import importlib

import pytest

from torbido.plans import expected_sql, expected_sql_names
from tests.oracle import assert_same

MODULES = [
    "torbido.plans.preparation",
    "torbido.plans.quality",
    "torbido.plans.cycles",
    "torbido.plans.scoring",
    "torbido.plans.streams",
    "torbido.plans.archiving",
]


def job(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", expected_sql_names())
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(name)(spark, tables_dir), tables_dir, expected_sql(name))

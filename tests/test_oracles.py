"""Every job that has reference SQL returns what the SQL returns, on the
sf0.01 tables and on the small copy with nulls, repeats and repeated keys."""

import importlib
import inspect

import pytest

from tests.oracle import assert_same

MODULES = ["periods", "listings", "profiles", "features", "text", "predictions", "assembly", "market"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"dealcast.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(mod, name.upper() + "_SQL"):
                out.append(pytest.param(fn, getattr(mod, name.upper() + "_SQL"), id=f"{m}.{name}"))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 55


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


ODD = CASES


@pytest.mark.parametrize("job, sql", ODD)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)

"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest

from compare import assert_same

MODULES = ("warehouse", "cleaning", "reports", "audits", "status", "patterns", "caseload", "members", "projections", "series", "exports", "conformed")


def _cases():
    for mod in MODULES:
        sql_mod = importlib.import_module(f"blotter.plans.{mod}_sql")
        for const in dir(sql_mod):
            if const.endswith("_SQL") and not const.startswith("_"):
                yield mod, const[: -len("_SQL")].lower()


@pytest.mark.parametrize("module, name", sorted(_cases()))
def test_matches_reference_sql(spark, mid_dir, module, name):
    plans = importlib.import_module(f"blotter.plans.{module}")
    sql = getattr(importlib.import_module(f"blotter.plans.{module}_sql"), name.upper() + "_SQL")
    df = getattr(plans, name)(spark, mid_dir)
    assert_same(df, sql, mid_dir)


@pytest.mark.parametrize("module, name", sorted(_cases()))
def test_odd_rows_match(spark, data_root, module, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy next to the scale folders")
    plans = importlib.import_module(f"blotter.plans.{module}")
    sql = getattr(importlib.import_module(f"blotter.plans.{module}_sql"), name.upper() + "_SQL")
    assert_same(getattr(plans, name)(spark, odd), sql, odd)

"""Every job that states its result as SQL must match DuckDB on the sample tables.

Runs on the smallest generated table set and on the odd set (nulls, repeated rows,
repeated keys).  A job ``name`` in ``sluiceway.plans.<module>`` is paired with the
constant ``NAME_SQL`` beside it.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck

MODULES = ["actions", "access", "orders", "people", "topics", "cells", "applications", "usage", "streams", "shopping", "reports", "search"]


def _pairs():
    out = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(f"sluiceway.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    out.append((mod_name, name))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def connections():
    root = data_root()
    return {sub: duck(os.path.join(root, sub)) for sub in ("sf0.001", "odd")}


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,name", PAIRS, ids=[p[1] for p in PAIRS])
def test_matches_sql(spark, connections, subset, mod_name, name):
    mod = importlib.import_module(f"sluiceway.plans.{mod_name}")
    folder = os.path.join(data_root(), subset)
    df = getattr(mod, name)(spark, folder)
    assert_same(df, connections[subset], getattr(mod, f"{name.upper()}_SQL"))

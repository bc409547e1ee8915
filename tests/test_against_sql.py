"""Every job that has reference SQL beside it gives the same rows as DuckDB.

Runs on the small copy with odd rows (nulls, repeats, repeated keys); set
THREADLENS_SQL_SCALES (e.g. "odd,sf0.001,sf0.01") to add scales.  The jobs and
their SQL are found by name in the plan modules.
"""

import importlib
import os

import pytest

from oracle import assert_same, data_dir

MODULES = ["feed", "graph", "posts", "text", "crawl", "relational", "reports", "streams"]


def _cases():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"threadlens.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    out.append((name, job))
    return out


SCALES = os.environ.get("THREADLENS_SQL_SCALES", "odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,job", _cases())
def test_job_matches_sql(spark, module, job, scale):
    mod = importlib.import_module(f"threadlens.plans.{module}")
    folder = data_dir(scale)
    assert_same(getattr(mod, job)(spark, folder), folder, getattr(mod, job.upper() + "_SQL"))

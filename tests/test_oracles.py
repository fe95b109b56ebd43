"""Every job with reference SQL returns exactly what the SQL returns, on the small and the odd tables."""

import importlib

import pytest

from tests.oracle import compare, data_dir

MODULES = ("corpus", "splits", "evaluation", "batches", "ingest", "tokens")


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(f"lexiflow.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower(), None)
                if job is not None:
                    yield pytest.param(job, getattr(mod, attr), id=attr[:-4].lower())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", list(_cases()))
def test_job_matches_sql(spark, job, sql, scale):
    source = data_dir(scale)
    compare(job(spark, source), source, sql)

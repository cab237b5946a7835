"""Every kind of job accepts tables with no rows."""

import pytest

from tessera.plans import factorization, ratings, text
from tests.conftest import TABLES, data_dir


@pytest.fixture(scope="module")
def empty_dir(spark, scratch_dir):
    path = f"{scratch_dir}/empty-tables"
    for t in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").limit(0).write.parquet(f"{path}/{t}.parquet")
    return path


def test_fold_errors_on_empty_tables(spark, empty_dir):
    rows = [tuple(r) for r in factorization.factorization_fold_rmse_job(spark, empty_dir).collect()]
    assert rows == [(i, 0, None) for i in range(1, 6)]

"""Every plan that has reference SQL returns exactly the rows of its SQL."""

import pytest

from nightjar import jobs
from nightjar.plans.reference_sql import available, reference_sql

from conftest import assert_same_rows, register_views, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_plan_matches_reference_sql(spark, duck, name, folder):
    source = sf_dir(folder)
    register_views(duck, source)
    expected = duck.execute(reference_sql(name)).fetchall()
    df = getattr(jobs, name)(spark, source)
    assert_same_rows([tuple(r) for r in df.collect()], expected)

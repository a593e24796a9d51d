"""Published pseudonyms are keyed digests of the ids, and no personal column is released."""

import hashlib
import hmac

import pytest

from nightjar import jobs
from nightjar.plans.pseudonyms import PersonalDataFound, check_release, pseudonym

from conftest import sf_dir
from helpers import make

SECRET = b"a secret made up for this test"


@pytest.mark.parametrize("secret", [SECRET, SECRET * 5])
def test_pseudonyms_equal_a_standard_hmac(spark, secret):
    ids = ["ALFKIS", "alfkis", "ALFKIS ", "É", "", None]
    found = spark.createDataFrame([(i,) for i in ids], "id string").select(pseudonym("id", "customer", secret)).collect()
    expected = [None if i is None else hmac.new(secret, f"customer:{i}".encode(), hashlib.sha256).hexdigest() for i in ids]
    assert [r[0] for r in found] == expected


def test_short_secrets_and_personal_columns_are_refused(spark):
    with pytest.raises(ValueError):
        pseudonym("id", "customer", b"short")
    with pytest.raises(PersonalDataFound, match="contactName"):
        check_release({"dim_suppliers": make(spark, "suppliers", [])})


def test_published_tables_join_by_pseudonym(spark, tmp_path):
    orders = jobs.pseudonymous_datamart(spark, sf_dir("sf0.001"), SECRET, str(tmp_path))
    staged = jobs.load_orders(spark, sf_dir("sf0.001"))
    assert orders.columns == ["orderID", "customer", "employee", "orderDate", "requiredDate", "shippedDate", "shipVia", "freight", "shipCountry"]
    by_id, by_pseudonym = (sorted(r[1] for r in df.groupBy(c).count().collect()) for df, c in ((staged, "employeeID"), (orders, "employee")))
    assert by_id == by_pseudonym and orders.count() == staged.count()
    staff = spark.table("datamart_pseudonymous.dim_employees")
    assert orders.where("employee IS NOT NULL").join(staff, "employee", "left_anti").isEmpty()
    managers = staff.selectExpr("reportsTo AS employee").where("employee IS NOT NULL")
    assert not managers.join(staff, "employee", "left_semi").isEmpty()

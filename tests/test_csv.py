"""Header CSV written in parallel and read back by name keeps every value."""

import gzip
import tempfile

import pytest

from nightjar import catalog
from nightjar.sources.files import read_csv, read_source_csv, write_csv

from helpers import d, make, ts


def test_values_survive_round_trip(spark):
    # Made-up employee rows with values that commonly break CSV handling.
    rows = [
        {"employeeID": 1, "lastName": "Ørsdotter", "firstName": " Ylva ", "postalCode": "00417",
         "notes": 'Said "hello", then left.\nSecond line; ünïcödé', "photo": "0xABCDEF0123456789",
         "reportsTo": 2, "birthDate": d("1971-03-29"), "homePhone": "", "extension": "0042"},
        {"employeeID": 2, "lastName": "Quill, Jr.", "firstName": None, "reportsTo": None, "region": "  "},
    ]
    df = make(spark, "employees", rows)
    path = tempfile.mkdtemp(prefix="nightjar-csv-") + "/employees"
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, catalog.struct_type("employees"))
    assert back.schema == catalog.struct_type("employees")
    got = {r.employeeID: r.asDict() for r in back.collect()}
    want = {r.employeeID: r.asDict() for r in df.collect()}
    # An empty string may come back as NULL; everything else is identical.
    want[1]["homePhone"] = got[1]["homePhone"] if got[1]["homePhone"] in ("", None) else want[1]["homePhone"]
    assert got == want


def test_timestamps_keep_microseconds(spark):
    df = make(spark, "order_details", [{"orderID": 1, "extracted_at": ts("2021-05-06T07:08:09.123456")}])
    path = tempfile.mkdtemp(prefix="nightjar-csv-") + "/lines"
    write_csv(df, path)
    back = read_csv(spark, path, catalog.struct_type("order_details")).first()
    assert back.extracted_at == df.first().extracted_at


def test_source_csv_keeps_text_keys_and_maps_missing_markers(spark, tmp_path):
    # Made-up source file: columns in another order, a NULL marker and a leading-zero key.
    (tmp_path / "territories.csv").write_text(
        "regionID,territoryID,territoryDescription\n1,00417,Elmfold\nNULL,00923,\"Tarn, XY\"\n",
        encoding="utf-8",
    )
    df = read_source_csv(spark, str(tmp_path / "territories.csv"), catalog.struct_type("territories"))
    assert sorted(tuple(r) for r in df.collect()) == [("00417", "Elmfold", 1), ("00923", "Tarn, XY", None)]


def test_source_csv_rejects_values_that_do_not_fit(spark, tmp_path):
    import pytest
    (tmp_path / "regions.csv").write_text("regionID,regionDescription\n2.5,North\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_source_csv(spark, str(tmp_path / "regions.csv"), catalog.struct_type("sales_regions")).collect()


@pytest.mark.parametrize("column,value", [("discount", "0.12345"), ("unitPrice", "1.00001"), ("quantity", "2.0x"), ("extracted_at", "2024-01-01")])
def test_numbers_and_times_that_would_change_are_refused(spark, tmp_path, column, value):
    (tmp_path / "lines.csv").write_text(f"orderID,{column}\n1,{value}\n", encoding="utf-8")
    declared = {f.name: f.dataType.simpleString() for f in catalog.struct_type("order_details").fields}
    with pytest.raises(Exception):
        read_source_csv(spark, str(tmp_path / "lines.csv"), f"orderID bigint, {column} {declared[column]}").collect()


def test_a_date_with_more_text_is_refused(spark, tmp_path):
    (tmp_path / "people.csv").write_text("employeeID,birthDate\n1,2020-01-01 garbage\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_source_csv(spark, str(tmp_path / "people.csv"), "employeeID bigint, birthDate date").collect()


def test_exact_numbers_are_read(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("discount,unitPrice\n0.1200,12\nNA,-3.50000\n", encoding="utf-8")
    rows = read_source_csv(spark, str(tmp_path / "lines.csv"), "unitPrice decimal(18,4), discount decimal(5,4)").collect()
    assert sorted(map(str, (r.unitPrice for r in rows))) == ["-3.5000", "12.0000"]


def test_gzipped_files_are_packed_at_the_fastest_level(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "id * 7919 % 10007 AS a", "concat('town ', id * 31 % 977) AS b").coalesce(1)
    write_csv(rows, str(tmp_path / "t"), compression="gzip")
    (packed,) = (f.read_bytes() for f in (tmp_path / "t").glob("part-*.gz"))
    fast, usual = (len(gzip.compress(gzip.decompress(packed), level)) for level in (1, 6))
    assert abs(len(packed) - fast) < abs(len(packed) - usual)

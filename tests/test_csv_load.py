"""Loading a folder of CSV files by header name."""

import os

import pytest

from orderlake.csv_load import load_csv_folder
from orderlake.plans.landing import MissingInputError
from orderlake.sources.csv import read_landed_csv
from orderlake.warehouse import Warehouse

# Made-up landed files: the second customers file orders its columns differently, the third lacks some.
ORDERS = (
    "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
    "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
    "o1,c1,delivered,2018-01-01 00:00:00,,,,\n"
)
ITEMS = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\no1,1,p1,s1,,9.5,NA\n"
CUSTOMERS = {
    "customers_a.csv": "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,1,x,SP\n",
    "customers_b.csv": 'Customer State,Customer City,customer_unique_id,customer_zip_code_prefix,CUSTOMER_ID\nRJ,"a\nb, c",u2,2,c2\nSP\n',
    "customers_c.csv": "customer_id,city\nc3,x\n",
    "customers_d.csv": "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n",
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def write(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_values_are_placed_by_header_name(spark, warehouse, tmp_path):
    folder = write(tmp_path / "landed", {"orders.csv": ORDERS, "order_items.csv": ITEMS, "notes.txt": "x\n", **CUSTOMERS})
    receipt = {(r.source_file, r.column_name): tuple(r)[2:] for r in load_csv_folder(warehouse, folder).collect()}
    customers = {tuple(r)[:6] for r in warehouse.table("bronze", "customers").collect()}
    assert customers == {
        ("c1", "u1", "1", "x", "SP", "customers_a.csv"),
        ("c2", "u2", "2", "a\nb, c", "RJ", "customers_b.csv"),
        (None, None, None, None, "SP", "customers_b.csv"),
    }
    assert [r.source_file for r in warehouse.table("quarantine", "nonconforming_files").collect()] == ["customers_c.csv"]
    assert receipt["customers_b.csv", "customer_state"] == ("customers", 2, 2, "RJ", "SP")
    assert receipt["customers_b.csv", "customer_id"] == ("customers", 2, 1, "c2", "c2")
    assert receipt["customers_d.csv", "customer_id"] == ("customers", 0, 0, None, None)
    assert receipt["order_items.csv", "freight_value"] == ("order_items", 1, 0, None, None)
    assert len(receipt) == 8 + 7 + 3 * 5


def test_all_missing_kinds_are_named(warehouse, tmp_path):
    folder = write(tmp_path / "landed", {"orders.csv": ORDERS, "customers.csv": ""})
    with pytest.raises(MissingInputError, match="customers, order_items"):
        load_csv_folder(warehouse, folder)


def test_a_sample_takes_the_first_order_lines_with_their_customers_and_items(spark, warehouse, tmp_path):
    header = ORDERS.partition("\n")[0]
    files = {f"orders_{i}.csv": f"{header}\n" + "".join(f"o{i}{j},c{i},x,,,,,\n" for j in range(3)) for i in range(9)}
    items = ITEMS.partition("\n")[0] + "\n" + "".join(f"o{i}{j},1,p,s,,1,1\n" * 2 for i in range(9) for j in range(3))
    customers = CUSTOMERS["customers_a.csv"].partition("\n")[0] + "\n" + "".join(f"c{i},u,1,x,SP\n" for i in range(9))
    folder = write(tmp_path / "landed", {**files, "order_items.csv": items, "customers.csv": customers})
    for i in range(9):  # the last name landed first
        os.utime(f"{folder}/orders_{i}.csv", (2_000_000_000 - i, 2_000_000_000 - i))
    receipt = load_csv_folder(warehouse, folder, sample_limit=5).collect()
    assert sorted(r.order_id for r in warehouse.table("bronze", "orders").collect()) == ["o70", "o71", "o80", "o81", "o82"]
    assert sorted(r.customer_id for r in warehouse.table("bronze", "customers").collect()) == ["c7", "c8"]
    assert warehouse.rows("bronze", "order_items") == warehouse.table("bronze", "order_items").count() == 10
    assert {r.lines for r in receipt if r.source_file == "orders_7.csv"} == {2}
    assert load_csv_folder(warehouse, folder, sample_limit=1000).count() > 0
    assert warehouse.rows("bronze", "orders") == 27


def test_large_files_without_line_breaks_in_fields_are_split(spark, tmp_path):
    header = ORDERS.partition("\n")[0]
    (tmp_path / "orders.csv").write_text(header + "\n" + "".join(f"o{i},c,x,,,,,\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = read_landed_csv(spark, str(tmp_path), "orders", multi_line=False, position="place")
        assert lines.select("place.file_block_start").distinct().count() > 3
        assert [r.order_id for r in lines.orderBy("place").collect()] == [f"o{i}" for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

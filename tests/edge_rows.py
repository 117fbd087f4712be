"""A small hand-made landing with the awkward cases of each rule (made up for the tests)."""

import json

ORDERS = [
    ("o1", "c1", "shipped", "2017-12-31 09:00:00", "", "", "", "2018-01-07 00:00:00"),
    ("o1", "c1", " Delivered ", "2018-01-01 23:00:00", "", "", "2018-01-07 01:00:00", "2018-01-07 00:00:00"),
    ("o2", "c2", "canceled", "2018-01-06 10:00:00", "", "", "", "2018-01-20 00:00:00"),
    ("o3", "c9", "created", "2018-01-07 08:00:00", "", "", "", ""),
    ("o3", "c9", "returned", "bad", "", "", "", ""),
    ("o4", "c1", "NA", "2018-04-21 12:00:00", "", "", "2018-04-20 00:00:00", "2018-04-20 00:00:00"),
    ("", "c1", "created", "2018-03-05 10:00:00", "", "", "", ""),
]
CUSTOMERS = [
    ("c1", "u2", "99999", "Rio", "rj"),
    ("c1", "u1", "01310", " São Paulo ", " sp"),
    ("c2", "", "11111", "Natal", "rn"),
    ("c2", "u3", "abc", "Recife", "pe"),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "2018-01-02 00:00:00", "99.00", "9.00"),
    ("o1", "1", "p1", "s1", "2018-01-03 00:00:00", "10.50", "2.00"),
    ("o1", "01", "p2", "s1", "2018-01-03 00:00:00", "bad", "1.25"),
    ("o1", "", "p2", "s1", "2018-01-03 00:00:00", "7.00", "1.00"),
    ("o4", "1", "p3", "s2", "2018-04-22 00:00:00", "20.00", ""),
    ("o8", "1", "p4", "s2", "2018-05-01 00:00:00", "5.00", "1.00"),
]
HOLIDAYS_2018 = [
    {"date": "2018-01-01", "name": "New Year", "type": "National"},
    {"date": "2018-01-01", "name": "New Year", "type": "National"},
    {"date": "2018-04-21", "name": "A", "type": "national"},
    {"date": "2018-04-21", "name": "B", "type": "national"},
    {"date": "2018-12-25", "name": " Christmas ", "type": "national"},
]


def raw_frames(spark):
    """The edge landing as raw tables: (orders, customers, items, landed_files, payloads)."""
    from datetime import datetime

    orders = spark.createDataFrame(
        [(*r, "orders_a.csv", i + 1) for i, r in enumerate(ORDERS)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string,"
        " order_approved_at string, order_delivered_carrier_date string,"
        " order_delivered_customer_date string, order_estimated_delivery_date string,"
        " source_file string, line_no long",
    )
    customers = spark.createDataFrame(
        [(*r, "customers_a.csv") for r in CUSTOMERS],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string,"
        " customer_city string, customer_state string, source_file string",
    )
    items = spark.createDataFrame(
        [(*r, "items_a.csv") for r in ITEMS],
        "order_id string, order_item_id string, product_id string, seller_id string,"
        " shipping_limit_date string, price string, freight_value string, source_file string",
    )
    from orderlake.sources.tables import KIND_COLUMNS

    landed = spark.createDataFrame(
        [
            ("orders_a.csv", "orders", ",".join(KIND_COLUMNS["orders"]), 100, datetime(2018, 6, 1)),
            ("customers_a.csv", "customers", ",".join(KIND_COLUMNS["customers"]), 100, datetime(2018, 6, 1)),
            ("items_a.csv", "order_items", ",".join(KIND_COLUMNS["order_items"]), 100, datetime(2018, 6, 1)),
        ],
        "source_file string, kind string, header_line string, byte_size long, landed_at timestamp_ntz",
    )
    payloads = spark.createDataFrame(
        [(2018, "https://holidays.example/2018", json.dumps(HOLIDAYS_2018))], "year int, url string, body string"
    )
    return orders, customers, items, landed, payloads

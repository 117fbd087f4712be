"""Quality reports, diagnostics and landing jobs equal their reference SQL."""

import pytest

from conftest import assert_same
from orderlake.plans import checks as C, checks_sql as CS, landing as L, landing_sql as LS

QUERIES = {
    "silver_quality_report": (C.silver_quality_report, CS.SILVER_QUALITY_REPORT_SQL),
    "gold_quality_report": (C.gold_quality_report, CS.GOLD_QUALITY_REPORT_SQL),
    "table_row_counts": (C.table_row_counts, CS.TABLE_ROW_COUNTS_SQL),
    "orphan_order_items": (C.orphan_order_items, CS.ORPHAN_ORDER_ITEMS_SQL),
    "orders_without_customer": (C.orders_without_customer, CS.ORDERS_WITHOUT_CUSTOMER_SQL),
    "milestone_order_violations": (C.milestone_order_violations, CS.MILESTONE_ORDER_VIOLATIONS_SQL),
    "negative_amount_items": (C.negative_amount_items, CS.NEGATIVE_AMOUNT_ITEMS_SQL),
    "holiday_date_conflicts": (C.holiday_date_conflicts, CS.HOLIDAY_DATE_CONFLICTS_SQL),
    "unparseable_values": (C.unparseable_values, CS.UNPARSEABLE_VALUES_SQL),
    "duplicate_keys_report": (C.duplicate_keys_report, CS.DUPLICATE_KEYS_REPORT_SQL),
    "holiday_payload_check": (C.holiday_payload_check, CS.HOLIDAY_PAYLOAD_CHECK_SQL),
    "header_normalization": (L.header_normalization, LS.HEADER_NORMALIZATION_SQL),
    "header_conformance": (L.header_conformance, LS.HEADER_CONFORMANCE_SQL),
    "missing_inputs": (L.missing_inputs, LS.MISSING_INPUTS_SQL),
    "first_rows": (L.first_rows, LS.FIRST_ROWS_SQL),
    "sample_customers": (L.sample_customers, LS.SAMPLE_CUSTOMERS_SQL),
    "sample_order_items": (L.sample_order_items, LS.SAMPLE_ORDER_ITEMS_SQL),
    "related_sample": (L.related_sample, LS.RELATED_SAMPLE_SQL),
    "late_landings": (L.late_landings, LS.LATE_LANDINGS_SQL),
    "single_file_load": (L.single_file_load, LS.SINGLE_FILE_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, duck_sf001, name):
    fn, sql = QUERIES[name]
    assert_same(fn(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    fn, sql = QUERIES[name]
    assert_same(fn(spark, odd), duck_odd, sql)

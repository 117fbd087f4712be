"""Files that depart from earlier ones, and misspelt city names."""

from datetime import datetime, timedelta

import pytest

from orderlake import drift
from orderlake.plans import cities
from orderlake.sources.tables import CUSTOMER_COLUMNS, RawTables

START = datetime(2018, 1, 1)


def save_landing(spark, folder, files):
    """Made-up customer files: each has a number of lines, of which some have no city."""
    lines = [("c", "u", "NA" if n < missing else "1", None if n < missing else "x", "SP", name) for name, _, count, missing in files for n in range(count)]
    spark.createDataFrame(lines, ", ".join(f"{c} string" for c in (*CUSTOMER_COLUMNS, "source_file"))).write.mode("overwrite").parquet(f"{folder}/raw_customers.parquet")
    landed = [(name, "customers", START + timedelta(days=day)) for name, day, _, _ in files] + [("notes", "other", START)]
    spark.createDataFrame(landed, "source_file string, kind string, landed_at timestamp_ntz").write.mode("overwrite").parquet(f"{folder}/landed_files.parquet")


def test_odd_files_are_named_once_eleven_came_before(spark, tmp_path):
    files = [("too early", 0, 300, 0)] + [(f"f{n:02}", n, 100 + n % 3, 1) for n in range(1, 13)]
    files += [("small", 20, 40, 0), ("gaps", 21, 100, 9), ("empty", 22, 0, 0), ("usual", 23, 101, 1)]
    landing, store = str(tmp_path / "landing"), str(tmp_path / "profiles")
    save_landing(spark, landing, files[:14])
    first = drift.feed_drift_alerts(spark, landing, store).collect()
    assert [tuple(r) for r in first] == [("small", "lines", "customers", 40, 101, 1)]
    # The lines of profiled files may be gone; only those of new files are read.
    save_landing(spark, landing, files[14:])
    second = sorted(tuple(r) for r in drift.feed_drift_alerts(spark, landing, store).collect())
    assert second == [
        ("empty", "lines", "customers", 0, 101, 1),
        ("gaps", "customer_city", "customers", 90, 9, 0),
        ("gaps", "customer_zip_code_prefix", "customers", 90, 9, 0),
        ("small", "lines", "customers", 40, 101, 1),
    ]
    profiles = drift.update_profiles(RawTables(spark, landing), store)
    assert profiles.count() == len(files)
    assert profiles.where("source_file = 'empty'").first().missing == {}


@pytest.fixture(scope="module")
def customers(spark):
    """Made-up customers of two states."""
    counts = {
        ("SP", "santa rosa"): 40, ("SP", "snata rosa"): 3, ("SP", "sant arosa"): 2, ("SP", "santa  rosa"): 2, ("SP", "santa rsa"): 1,
        ("SP", "sannta rosa"): 10, ("SP", "sannta roza"): 1, ("SP", "santa rita"): 5, ("SP", "mira"): 30, ("SP", "vira"): 20, ("SP", "mia"): 1,
        ("RJ", "snata rosa"): 2, (None, "campos"): 8, (None, "camops"): 1, ("SP", ""): 2, ("SP", None): 2,
    }
    rows = [(f"{state}{city}{n}", state, city) for (state, city), count in counts.items() for n in range(count)]
    return spark.createDataFrame(rows, "customer_id string, customer_state string, customer_city string")


def test_rare_spellings_are_repaired_within_their_state(customers):
    found = {(r.state, r.spelling): r.city for r in cities.build_city_corrections(customers).collect()}
    assert found == {
        ("SP", "snata rosa"): "santa rosa", ("SP", "sant arosa"): "santa rosa", ("SP", "santa  rosa"): "santa rosa",
        ("SP", "santa rsa"): "santa rosa", ("SP", "sannta rosa"): "santa rosa", (None, "camops"): "campos",
        # "sannta roza" is one slip away only from another misspelling, and "mia" is too short to tell.
    }


def test_every_customer_keeps_one_row(customers):
    repaired = cities.repair_cities(customers, cities.build_city_corrections(customers))
    assert repaired.count() == customers.count() == repaired.select("customer_id").distinct().count()
    assert repaired.where("(typed_city is null) != (city is null)").isEmpty()
    assert repaired.where("customer_state is null").select("city").distinct().count() == 1
    assert cities.build_city_corrections(customers.limit(0)).isEmpty()

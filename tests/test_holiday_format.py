"""The holiday API as a data source, with files in place of its responses."""

import pytest

from orderlake.sources.holiday_format import HolidayApi
from orderlake.sources.holidays import fetch_payloads


def test_source_gives_one_response_per_year(spark, tmp_path):
    (tmp_path / "2016.json").write_text('[{"name": "Dia da Confraternização"}]', encoding="utf-8")
    (tmp_path / "2017.json").write_bytes(b"\xff\xfe")  # not UTF-8
    template = f"file://{tmp_path}/{{year}}.json"
    spark.dataSource.register(HolidayApi)
    read = spark.read.format("holiday_api").option("startYear", 2016)
    rows = read.option("endYear", 2018).load(template)
    fetched = fetch_payloads(spark, 2016, 2018, template)
    assert rows.schema == fetched.schema and rows.rdd.getNumPartitions() == 3
    got = sorted(tuple(r) for r in rows.collect())
    assert got == sorted(tuple(r) for r in fetched.collect())
    assert [r[2] is None for r in got] == [False, True, True]
    assert read.option("endYear", 2015).load(template).count() == 0


def test_missing_options_are_named(spark):
    spark.dataSource.register(HolidayApi)
    with pytest.raises(Exception, match="startYear, endYear"):
        spark.read.format("holiday_api").load("file:///none/{year}").collect()

"""Holiday API responses as a Spark data source.

    spark.dataSource.register(HolidayApi)
    spark.read.format("holiday_api").option("startYear", 2016).option("endYear", 2018).load("https://holidays.example/{year}")

gives the rows of ``holidays.fetch_payloads``: ``(year, url, body)``, one task per year. The library
must be importable on the executors.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterator, Sequence

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from orderlake.sources.holidays import PAYLOAD_SCHEMA


class HolidayApi(DataSource):
    """Options: ``path`` (the API's address with ``{year}``), ``startYear``, ``endYear``, and ``timeout`` in seconds."""

    @classmethod
    def name(cls) -> str:
        return "holiday_api"

    def schema(self):
        return PAYLOAD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        missing = [option for option in ("path", "startYear", "endYear") if self.options.get(option) is None]
        if missing:
            raise ValueError(f"the holiday source needs the option(s) {', '.join(missing)}")
        years = range(int(self.options["startYear"]), int(self.options["endYear"]) + 1)
        return HolidayApiReader(self.options["path"], years, float(self.options.get("timeout", 30)))


class HolidayApiReader(DataSourceReader):
    def __init__(self, template: str, years: Sequence[int], timeout: float):
        self.template, self.years, self.timeout = template, years, timeout

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(year) for year in self.years]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        """The year's response; its body is NULL if it is missing or an error, so that all such years can be named."""
        if partition is None:  # a range without years has no partition
            return
        url = self.template.format(year=partition.value)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                body = response.read().decode("utf-8")
        except (OSError, UnicodeDecodeError):
            body = None
        yield partition.value, url, body

"""orderlake: an order-data lakehouse built on Spark DataFrames.

Raw order, customer and order-item lines and public-holiday API responses are
turned into a bronze layer (text with lineage), a silver layer (one typed row
per key) and a gold star schema (customer, date and status dimensions around
an order fact), with data-quality checks at every layer.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

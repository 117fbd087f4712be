"""Incremental upkeep of silver and gold tables from streams of landed lines."""

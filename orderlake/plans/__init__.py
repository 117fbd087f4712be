"""Table models of each layer and the reports built on them.

Builders named ``build_*`` take and return DataFrames and do no I/O. Functions
named after a table or report take ``(spark, folder)``, read the raw inputs of
that folder and return the lazily planned result.
"""

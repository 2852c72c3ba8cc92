"""feedlake: feed ingestion, data quality and reconciliation on Spark DataFrames.

The package turns landed file deliveries (text lines, workbooks, archives) into
typed, reconciled lake partitions and serves governed views and load reports.
Every operator is a plain function from DataFrames to DataFrames, so Catalyst
plans a whole load as one query.
"""

__all__ = ["session", "tables", "spec"]

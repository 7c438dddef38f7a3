"""Structured Streaming jobs over landed sales, customer changes and upload lines.

Sources are folders of Parquet files read in arrival order.  Append-only
results, first arrivals among them, use Spark's file sink, whose commit log gives exactly-once
output across stops and restarts.  Customer changes are merged into a stored table, which
keeps the number of the last merged micro-batch.  Running aggregates are written per
micro-batch as change records; readers take the latest record per key, so a replayed
micro-batch only repeats records that are already there.
"""

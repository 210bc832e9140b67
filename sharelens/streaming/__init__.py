"""Upkeep of the sales and CRM tables as files land.

Each stream decodes what lands once and appends it to a Parquet table with
Spark's own file sink, which commits every micro-batch exactly once, also when a
run stops inside a batch and restarts. What a later delivery replaces is settled
on reading, so a micro-batch reads and writes only its own rows.
"""

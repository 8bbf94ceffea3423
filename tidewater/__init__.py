"""tidewater: a Spark-native medallion warehouse for private-markets data.

Raw feed rows (bronze) are cleaned, typed, deduplicated and validated into keyed
silver tables, failed rows are quarantined, and a star schema (gold) of
dimensions, ownership bridges and facts is built on top, together with
reporting views, run auditing and metadata-driven quality checks.

Everything is expressed with the DataFrame API so that Catalyst plans the
joins, aggregations and shuffles; no Python code runs per row.
"""

__version__ = "0.1.0"

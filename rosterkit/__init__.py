"""Contact-list preparation for membership extracts, built on Spark DataFrames.

Subpackages:

- ``functions``: scalar rules (flags, phones, dates, integers, names) as Column expressions.
- ``sources``: declared schemas, Parquet and CSV readers, list writers.
- ``operators``: reusable DataFrame steps (masking, dedupe, lookups, joins, graphs, review).
- ``plans``: the preparation jobs, the finished lists and the reports built from them.
- ``streaming``: incremental versions of the keyed jobs, driven by Structured Streaming.
"""

__version__ = "0.1.0"

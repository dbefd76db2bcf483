"""inmoframe: property-listing analytics on Spark DataFrames.

The package turns stored listing pages and crawler cards into typed listing
tables, keeps the latest state of every listing with batch or streaming
merges, values whole markets under buy-to-let assumptions and produces the
reports a listings site and its dashboard show.

Layout:

- ``functions``: column expressions (text rules, ids, money, rounding).
- ``operators``: DataFrame -> DataFrame transformations.
- ``sources``: schemas, table readers and publishing writers.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the merge and counters.
"""

__version__ = "0.1.0"

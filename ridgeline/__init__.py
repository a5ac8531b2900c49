"""ridgeline: Spark-native business tables for a home-listing marketplace.

The library turns raw feeds (web hits, app beacons, tag-manager clicks,
listing and property change logs, customer-master references, leads,
contract assets, deeds and dated lookup files) into analysis-ready tables.
Every job is a plain function over DataFrames; I/O stays at the edges.

Subpackages:

- ``functions``: column expressions and rule vocabularies.
- ``operators``: reusable DataFrame steps (latest-per-key, as-of, pivots,
  conditional counts, bounded broadcast joins, graph resolution).
- ``sources``: readers and writers (drifting Parquet, partition selection,
  header files, archives, nested JSON, partition overwrite, staged publish,
  compaction, typed CSV conversion).
- ``plans``: business tables and jobs built from the operators.
- ``streaming``: Structured Streaming versions of the clickstream jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

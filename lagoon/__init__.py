"""lagoon: a Spark-native toolkit for a raw -> trusted -> refined data lake.

The package cleans messy CSV, JSON and text inputs, moves them through lake
zones, models them as star and snowflake schemas and answers ranking,
frequency and trend questions about them. Every job is a plain function over
DataFrames built from Spark's own expressions, so Catalyst plans it and the
work stays on the executors.

Layout:

- ``lagoon.sources``   readers, writers, lake landing and catalog registration
- ``lagoon.functions`` column cleaning, parsing, hashing and nested-data helpers
- ``lagoon.operators`` relational building blocks: joins, aggregates, ranks
- ``lagoon.plans``     the jobs of each domain (shop, rentals, film lake, ...)
- ``lagoon.streaming`` incremental trusting of landed files
"""

__version__ = "0.1.0"

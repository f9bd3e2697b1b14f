"""martcraft: Spark jobs that turn raw retail extracts into trusted revenue tables.

The library is organised in layers:

* ``functions``  column expressions (text cleaning, parsing, money arithmetic)
* ``operators``  reusable ``DataFrame -> DataFrame`` building blocks
  (deduplication, lookups, rollups, type-2 history, data tests, monitors)
* ``sources``    readers and writers for extracts and stored tables
* ``plans``      the retail pipeline and the analyses built on it
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

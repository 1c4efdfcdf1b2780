"""martkit: turn landed hospital-encounter files into a tested star schema on Spark.

Subpackages:

* ``sources``   - readers for landed files: line tables, quoted CSV lines, zip archives.
* ``functions`` - Column expressions: code conforming, strict integer parsing, trimming.
* ``operators`` - DataFrame operators: forward fill, top-1 per key, slot unpivot,
  bounded broadcast joins, data-quality checks, sketches.
* ``plans``     - stored tables: namespaces, create-once, replace, append-by-key, merge,
  exports, atomic publication.
* ``streaming`` - Structured Streaming ingest with exactly-once appends.
* ``hospital``  - the hospital-encounter warehouse composed from the pieces above.
"""

__version__ = "0.1.0"

"""quarry: Spark jobs for outbreak panels, cafe sales cleaning and catalogue page extraction.

Subpackages:

* ``sources``   -- declared schemas, table readers, sinks that write and read back.
* ``functions`` -- column expressions (count-text parsing, percentages, sentinels, day hashing).
* ``operators`` -- reusable DataFrame operators (running totals, global numbering,
  proportional quotas, latest-per-key, ranked top-k, HTML extraction).
* ``plans``     -- the named jobs over the raw tables: panel reports, sales cleaning
  and audits, listing extraction.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""tallyloom: batch and streaming analytics over raw delimited text records, built on Spark.

Raw lines (one row per delivered line, with its file, line number and load time) are split by
position into typed records, malformed lines are set aside with a reason, and the records are
aggregated, enriched from lookup files and written back as delimited text reports.

Layout:

* ``functions``  column expressions: field splitting, strict value parsing, tokens, rendering
* ``sources``    readers for line tables and text folders, and text report sinks
* ``operators``  table operators: validation, filters, keyed aggregates, lookups, graphs
* ``plans``      the jobs themselves, one module per kind of record
* ``streaming``  the same jobs kept up to date as lines arrive
* ``catalog``    every job bound to a folder of line tables by name
* ``jobs``       command-line jobs: input locations in, text reports or typed tables out
* ``session``    a session configured for the jobs, and the shared checkpoint folder
"""

__version__ = "0.1.0"

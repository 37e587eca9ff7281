"""leadlake: business-contact data pipelines on Spark DataFrames.

The package turns stored web pages and raw lead feeds into a deduplicated
master lead table, keeps that table current in batch or as a stream, reports
on data quality and coverage, and prepares ordered outreach queues and
message drafts as tables for people to review.  It never crawls websites and
never sends messages.

Layout:

* ``sources``   -- reading tables and feeds, writing snapshots and versions
* ``functions`` -- column expressions (phones, emails, URLs, text, HTML)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- whole jobs over a folder of tables, one per query name
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

"""slotwise: turn hand-kept spreadsheets of weekly meetings into published schedules.

Every stage is a Spark DataFrame job over one table that holds all sites at
once: exported sheet rows are deduplicated and ranked, header and footer rows
are trimmed, each row is validated (bad rows go to a rejects table with a
reason), weekday and clock text become the next UTC start in the site's time
zone, meetings are classified, ordered and serialised as one JSON document per
site, and the document is injected into the site's HTML template.

Package layout:

* ``sources``   - explicit schemas and readers for the input tables.
* ``functions`` - column expressions (text rules, clock rules, JSON).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - jobs that write outputs (published files, tables).
* ``streaming`` - the continuous hourly refresh.
* ``queries``   - one function per named query, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"

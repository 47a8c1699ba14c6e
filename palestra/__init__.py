"""palestra: gym membership and class-booking analytics on Apache Spark.

The library is a set of DataFrame functions over the gym tables (members,
bookings, payments, invoices, audit trail, change log, landing files and
cash-register workbooks):

* ``palestra.sources``   typed table readers, CSV landing-line and Excel loaders
* ``palestra.functions`` reusable column expressions and de-duplication rules
* ``palestra.operators`` the analyses, extracts, audits, change handling and backups
* ``palestra.streaming`` Structured Streaming jobs (audit monitor, live tables)
* ``palestra.plans``     ready-made jobs of the form ``job(spark, root)`` that read
  the tables under ``root`` and return the result DataFrame
"""

__version__ = "0.1.0"

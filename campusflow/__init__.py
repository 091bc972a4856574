"""Campus records analytics on Spark.

Grade reports, payroll calculation and reconciliation, room and section
allocation under capacity limits, integrity checks and request streams for a
school's student, staff, course, section, score and pay tables.

Layout:

* ``sources``    typed table schemas, scans, ingest with quarantine, versioned
  snapshots and the legacy-layout importer.
* ``functions``  column expressions: pay scale, income tax, semesters,
  half-up rounding, id card checks.
* ``operators``  DataFrame-in, DataFrame-out operators, one module per domain.
* ``plans``      jobs of ``(spark, location)`` that read the tables under a
  folder, run operators over whole tables and write results.
* ``streaming``  Structured Streaming jobs over arriving requests.
"""

__version__ = "0.1.0"

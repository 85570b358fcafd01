"""Traffic and air-quality analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions grouped by concern:

* ``sources``    - reading the raw tables, CSV folders and region boundaries; writing outputs.
* ``functions``  - column expressions: time parsing, name normalisation, UTM projection,
  air-quality bands, correlation formulas.
* ``operators``  - ingest, cleaning, ordered scans, spatial matching, hourly profiles,
  summaries, features, models and scoring.
* ``plans``      - named jobs that read the study's tables from a folder and return results.
* ``streaming``  - restartable Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"

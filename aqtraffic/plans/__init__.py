"""Named jobs: each reads the study's tables from a folder and returns its result.

Every job takes ``(spark, folder)`` plus keyword parameters with the study's defaults.
Jobs that the study saves to disk also write their outputs to a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return the written result.
"""

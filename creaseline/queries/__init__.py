"""Entry points for running each analysis and job on one data folder: `f(spark, folder)` returns a DataFrame.

These convenience wrappers are intended for notebooks and schedulers. They use the default thresholds, and jobs write
to a scratch folder, so the data folder is never modified.
"""

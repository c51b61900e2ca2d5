"""threadlens: forum-post analytics on Apache Spark.

The library lands raw forum submissions, cleans and deduplicates them, builds
TF-IDF features, fits a distributed non-negative matrix factorisation topic
model, scores rule-based sentiment, flags days whose volume jumps above a
trailing baseline, stores the results atomically and answers the dashboard
queries over them. Every operator is a ``DataFrame -> DataFrame`` function so
that jobs compose with ``DataFrame.transform`` and Catalyst optimises the whole
plan.

Sub-packages:

* ``functions``  column expressions (text normalisation, dates, rounding)
* ``sources``    landing, listings, planted defects, table store, upserts
* ``operators``  cleaning, features, topic model, sentiment, time series, reports
* ``plans``      whole jobs that read a folder of tables and run operators
* ``streaming``  Structured Streaming versions of the cleaning and volume jobs
"""

__version__ = "0.1.0"

"""fundscope: Spark-native analytics for company and venture-funding data.

The package turns landed news feeds, story searches, company web pages and raw
company records into clean, de-duplicated company tables, and reports on
funding, text, segments, risk and co-investment patterns.  Every operator is a
plain function from DataFrames to a lazy DataFrame, so Catalyst plans the whole
job and nothing passes through the Spark driver except small counters.

Layout:

* ``sources``   typed table scans, payload parsers, page parsing and sinks
* ``functions`` column expressions (cleaning, match keys, extraction, labels)
* ``operators`` DataFrame operators: preparation, quality, merging, reports,
  text mining, segmentation and pattern mining
* ``plans``     runnable jobs over a folder of tables, one per report or load
* ``streaming`` Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"

"""tagpulse: hashtag and sentiment analytics over short public posts, on Spark.

The package is organised by layer:

- ``functions``: Column -> Column expressions (hashtag normalisation, text
  cleaning, lexicon scoring, line and report parsing).
- ``operators``: DataFrame -> DataFrame building blocks (first deliveries,
  tag occurrences, topic matches, sentiment histograms, top-k, exact
  distributed percentiles, graph iterations).
- ``sources`` / ``sinks``: readers and writers for the landed feed, relayed
  tagged lines and the per-batch report text formats.
- ``plans``: the named analytics jobs, each a function of a SparkSession and a
  folder of tables.
- ``streaming``: Structured Streaming jobs over landed files.
"""

__version__ = "0.1.0"

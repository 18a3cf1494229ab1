"""tabscore: rare-event (fraud) detection on Spark DataFrames, MLlib and Structured Streaming.

The library loads and joins labelled transaction tables, profiles their columns, fits a feature
pipeline from a column manifest, rebalances the classes, trains and evaluates classifiers, and
scores a stream of JSON messages with the saved models.

Sub-packages:

* ``sources``   -- table readers, the message source and the sinks.
* ``functions`` -- column-level helpers: JSON decoding, keyed random draws, vector arithmetic.
* ``operators`` -- DataFrame -> DataFrame building blocks: joins, profiles, features,
  rebalancing, neighbours, evaluation and models.
* ``plans``     -- end-to-end jobs that take a data folder and return a result DataFrame.
* ``streaming`` -- the stream scoring job and its restart and parity checks.
"""

__version__ = "0.1.0"

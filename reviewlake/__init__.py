"""reviewlake: a PySpark-native pipeline for product reviews.

Raw JSON Lines reviews are landed, validated, quarantined, deduplicated,
cleaned and enriched into partitioned Parquet (silver), checked for quality
and drift, aggregated into marts, and used to train and apply a TF-IDF
sentiment classifier.  Every step is a function of DataFrames on the
caller's SparkSession.

Where to start: ``reviewlake.plans.jobs`` (the stages that write: transform,
incremental refresh, gold, quality gate, training, the whole run),
``reviewlake.operators`` (the DataFrame operators they compose),
``reviewlake.sources`` (parsing, landing, catalog, writers),
``reviewlake.streaming.jobs`` (the same work on arriving files), and
``python -m reviewlake --help`` for the command line.
"""

__version__ = "0.1.0"

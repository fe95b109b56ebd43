"""lexiflow: Spark jobs for labelled customer-message data.

The package turns raw labelled messages into a clean, deduplicated and
template-filled corpus, cuts reproducible stratified splits, evaluates and
selects intent classifiers from their scores, trains and retrains MLlib
classifiers, and moves messages between topic records and a lakehouse table,
in batch and as Structured Streaming jobs.

Every function takes or returns Spark DataFrames; the caller owns the
SparkSession.
"""

__version__ = "0.1.0"

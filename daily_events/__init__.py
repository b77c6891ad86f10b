"""Daily event batches on Spark.

Find a dataset's landing CSV files for a process date and location profile,
parse them with per-file headers, drop events without a type, add each event's
calendar date and amount tier, publish raw and enriched views, and load,
check and report on the event history, in batch or as a stream.
"""

__version__ = "0.1.0"

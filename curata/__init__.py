"""curata: recommendation analytics on Apache Spark.

A viewer/title/rating store kept as Parquet tables, a baseline and a neural
recommender that rank unseen titles for every viewer in one job, logs of served
lists and engagements, and Precision at Curation (PaC) metrics in batch and
with Structured Streaming.
"""

__version__ = "0.1.0"

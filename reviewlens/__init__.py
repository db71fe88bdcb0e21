"""Product-review analytics on Spark.

Turns a table of product reviews into per-product features (review, vote and
verification statistics, text measures, lexicon sentiment, class-distinctive
vocabularies and TF-IDF), then trains, validates and applies binary product
classifiers. Everything is expressed with DataFrames, Spark SQL and MLlib so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "ml", "plans", "streaming"]

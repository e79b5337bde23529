"""feedlens: social-media post analytics as composable Spark DataFrame operators.

Layers:

* ``feedlens.functions`` -- column expressions (cleaning, tokenising, parsing, text statistics).
* ``feedlens.sources`` -- declared schemas, table loading, CSV/Parquet stores and upserts.
* ``feedlens.operators`` -- DataFrame -> DataFrame operators (reports, sentiment, term weighting,
  topic models, SVD, graph analytics).
* ``feedlens.plans`` -- end-to-end jobs and the named queries that run them over a table folder.
* ``feedlens.streaming`` -- Structured Streaming ingest of landed post files.
"""

__version__ = "0.1.0"

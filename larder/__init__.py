"""larder: a Spark-native retail feed pipeline.

Raw sales, inventory, API-order, product-master and store-event drops are
landed in a bronze layer, standardised and validated into silver tables,
turned into a star schema with stable surrogate keys, and reported on.
Every step is a DataFrame or Structured Streaming transformation built from
Spark's own functions, so Catalyst plans the work and executors do it.

Layout:
  functions/  Column expressions: strict parsing, key normalisation, keys.
  sources/    Reading landed feeds and layer tables, writing layer tables.
  operators/  DataFrame -> DataFrame building blocks (cleaning, dimensions,
              facts, windows, sketches, as-of joins, sessions, learning).
  plans/      Whole jobs: read the raw tables, run operators, write layers.
  streaming/  File-stream jobs with checkpoints and state.
"""

__version__ = "0.1.0"

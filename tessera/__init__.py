"""tessera: table profiling, feature preparation, model fitting and evaluation on Spark.

The library is a set of plain functions over Spark DataFrames:

* ``tessera.sources``   - declared-schema scans (Parquet, CSV, JDBC) and stage tables.
* ``tessera.functions`` - column expressions (guarded number parsing, vector access, formatting).
* ``tessera.operators`` - reusable DataFrame operators: profiling, feature preparation,
  splitting, model fitting, running sums and evaluation metrics.
* ``tessera.plans``     - end-to-end jobs for the house-price, patient, score and order data.
* ``tessera.streaming`` - incremental, restart-safe ingestion into stage tables.
"""

__version__ = "0.1.0"

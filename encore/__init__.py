"""encore: patron feature engineering and subscription propensity scoring on Spark.

Subpackages:

* ``functions`` -- column-to-column helpers (null tokens, number and date parsing, recodes, clipping).
* ``sources``   -- declared table schemas, table loading, CSV scans and sinks, shared storage paths.
* ``operators`` -- DataFrame-to-DataFrame building blocks (modes, imputation, encoding, scaling,
  folds, metrics, models, validation, table merges).
* ``plans``     -- the composed jobs: account features, training, scoring, the end-to-end run.
* ``streaming`` -- Structured Streaming versions of feature maintenance and request scoring.
"""

REFERENCE_YEAR = 2015
SEED = 42

"""Spark-native purchase-propensity analytics.

Clean customer snapshots into leakage-free feature tables, encode and split
them, tune and train boosted-tree classifiers, publish versioned models, score
customers in batch or as a stream, and measure the results with exact metrics
and decile lift reports. Every data-sized step runs as DataFrame or MLlib work
on the cluster; only small summaries (category dictionaries, tree ensembles,
per-partition counts) ever reach the driver.

Subpackages:

* ``sources``   -- declared schemas, table readers and writers, the model
  registry and the shared working folder.
* ``functions`` -- column-level helpers: name standardisation, column roles,
  label and segment expressions, safe ratios.
* ``operators`` -- DataFrame -> DataFrame building blocks: cleaning,
  profiling, distributed ranking, metrics, lift, drift, encoding, modelling.
* ``plans``     -- end-to-end jobs that read a table folder and return a
  DataFrame; each is one named query of the library.
* ``streaming`` -- Structured Streaming versions of ingestion, scoring and
  running summaries.
"""

__version__ = "0.1.0"

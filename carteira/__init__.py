"""carteira: customer analytics and credit scoring as Spark jobs.

Sub-packages:

* ``sources``   -- explicit schemas, table readers, CSV/JDBC/Arrow sources and sinks
* ``functions`` -- column expressions (dates, rates, logits, quantile functions, grades)
* ``operators`` -- reusable DataFrame operators (exact quantiles, ordered scans,
  sampling, profiling, weight of evidence, evaluation, features, models)
* ``plans``     -- the named jobs: each takes a SparkSession and a folder of tables
* ``streaming`` -- incremental and streaming versions of the segmentation and scoring jobs
"""

__version__ = "0.1.0"

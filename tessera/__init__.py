"""tessera: batch and streaming analytics over ratings, graphs, text and readings on Apache Spark.

Every public function takes DataFrames (or a SparkSession and a folder of Parquet tables) and
returns a DataFrame built from Spark's own operators, so Catalyst plans and Tungsten runs the work.
Subpackages:

* ``sources``   -- table loading, delimited-text readers and writers
* ``functions`` -- column expressions (tokenising, unit conversion, cosine, ...)
* ``operators`` -- reusable relational building blocks (top-k, ordered positions, co-rating pairs, BFS)
* ``plans``     -- the analytic jobs, grouped by domain
* ``streaming`` -- incremental versions of several jobs on Structured Streaming
"""

__version__ = "0.1.0"

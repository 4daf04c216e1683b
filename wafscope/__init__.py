"""wafscope: score web application firewalls from labelled HTTP traffic with Spark.

The package turns labelled request corpora, recorded firewall responses and
exported result tables into detection metrics, example requests, grades and
comparison tables.  Every operator is a function from DataFrames to a
DataFrame (or a Column helper), so it runs unchanged from a laptop session to
a large cluster.

Subpackages:

* ``sources``   -- readers and writers: corpora, configuration documents,
  payload lists, the results table.
* ``functions`` -- Column expressions: score rounding, grades, text encoding,
  JSON header rendering, path labels.
* ``operators`` -- the relational work: verdicts, metrics, example requests,
  comparisons, target checks, sampling.
* ``plans``     -- end-to-end runs (fresh, fast, resume, reuse) and the
  report record.
* ``streaming`` -- the results table and scorecard kept current from a
  stream of response attempts.
"""

__version__ = "0.1.0"

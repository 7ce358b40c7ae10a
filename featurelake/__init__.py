"""featurelake: Spark-native extraction and enrichment of map features.

The package turns a release catalog of map features (places, road segments,
buildings) into analysis-ready tables.  Every operator is a plain
``DataFrame -> DataFrame`` transformation built from Spark SQL expressions, so
chains of operators fuse into one scan and Catalyst keeps predicate pushdown
and nested column pruning.

Subpackages:

* ``functions``  - column expressions (text guards, slugs, JSON text, WKB
  geometry, access-rule keys).
* ``sources``    - the table layout, the release catalog, the taxonomy file,
  feature scans and sinks.
* ``operators``  - per-row enrichers, joins and aggregates.
* ``plans``      - end-to-end jobs and reports over a table folder.
* ``streaming``  - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python code to executors with each UDF, so Python workers
# need no separate installation of featurelake.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

"""cinemetric: movie-rating and survey analytics as PySpark DataFrame jobs.

Subpackages:

* ``sources``    feed schemas, bronze and layer tables
* ``functions``  scalar column expressions (parsing, labels, rounding)
* ``operators``  reusable relational pieces and data-quality rules
* ``plans``      the jobs as DataFrame-to-DataFrame functions, with reference SQL
* ``streaming``  ingestion, layered refresh, incremental and streaming jobs

``cinemetric.jobs`` runs any job on a folder of bronze tables; ``python -m
cinemetric`` does the same from the command line.
"""

__version__ = "0.1.0"

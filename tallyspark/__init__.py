"""tallyspark: retail sales curation and reporting on Apache Spark.

The library turns raw transaction feeds from several source systems into one
curated transaction table and the dashboard reports built on it.  Every step is
a ``DataFrame -> DataFrame`` function, so a job is a chain of declarative Spark
transformations that Catalyst optimises and the cluster executes in parallel.

Subpackages:

* ``functions`` - column expressions (text standardisation, day-first date
  parsing, half-to-even rounding, missing-value tokens).
* ``sources`` - declared-schema readers, the workbook decoder, and writers.
* ``operators`` - deduplication, cleaning, enrichment, quality audits,
  KPIs and reports.
* ``plans`` - the curation chain and the whole refresh job.
* ``streaming`` - incremental and Structured Streaming versions of curation.
"""

from tallyspark.options import CurateOptions

__all__ = ["CurateOptions"]

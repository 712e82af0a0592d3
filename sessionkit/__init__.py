"""sessionkit: user-activity analytics as composable Spark DataFrame operators.

Raw session/purchase exports are cleaned and validated, enriched with cohort,
engagement and lifetime-value features, modelled as dimension and fact tables
with incremental loads, checked for quality, and summarised in lifecycle,
revenue, engagement, churn and funnel reports. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own column expressions,
so Catalyst plans the whole job and nothing passes through the driver.

Layout:

* ``functions``  column expressions (trimming, parsing, keys, exact rounding,
  user-agent families, bands)
* ``sources``    table readers, file sinks, report store
* ``operators``  cleaning, features, dimensional model, incremental loads,
  reports, quality checks, identity stitching, churn model
* ``streaming``  the JSON activity feed as Structured Streaming jobs
* ``plans``      named jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"

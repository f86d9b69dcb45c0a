"""riskloom: credit-risk analytics for loan books on Apache Spark.

The package reads coded applicant intake files, validates and decodes them into a
loan book, trains and compares default models with Spark ML, scores and tiers every
loan, and publishes portfolio KPIs (exposure, default rates by segment, calibration,
score quality) as DataFrames and SQL views.

Layout:

* ``functions``  -- reusable ``Column`` builders (default flag, tiers, exact rounding).
* ``sources``    -- declared-schema readers and the table store used by the jobs.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (intake, KPIs, audits,
  evaluation, features, models).
* ``plans``      -- runnable jobs that take ``(spark, root)`` where ``root`` is a folder
  holding the input tables.
* ``streaming``  -- Structured Streaming versions of intake and KPI maintenance.
"""

__version__ = "0.1.0"

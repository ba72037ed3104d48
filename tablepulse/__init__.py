"""tablepulse: table health and column profiles on Spark.

Start with :func:`tablepulse.operators.health.table_health`,
:func:`tablepulse.operators.profile.column_profile` and
:func:`tablepulse.plans.job.profile_job`; see the README for the rest.
"""

__version__ = "0.1.0"

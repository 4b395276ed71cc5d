"""tessellate: Spark jobs for bike-share mobility analytics, a live station feed,
health-statistics triples, demand and customer-satisfaction models, essay copy
detection and face-photo checks.

Every operator is a function from DataFrames to DataFrames built on Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.  Whole jobs
that read the raw tables from a folder live in :mod:`tessellate.plans`.
"""

__version__ = "0.1.0"

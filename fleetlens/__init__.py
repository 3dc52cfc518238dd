"""fleetlens: fleet-monitoring analytics for multi-tenant health-app deployments on Spark.

Every report is a function from DataFrames to a DataFrame; tenancy is a column, so one
Spark job covers every tenant at once. See README.md for the module map.
"""

from fleetlens.params import DEFAULT_AS_OF, DEFAULT_PREFIX

__all__ = ["DEFAULT_AS_OF", "DEFAULT_PREFIX"]

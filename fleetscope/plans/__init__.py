"""Jobs: each composes sources and operators into one Spark plan over whole tables."""

from fleetscope.plans.reference import reference_sql

__all__ = ["reference_sql"]

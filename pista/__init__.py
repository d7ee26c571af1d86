"""pista: airline operations data on Spark.

Validated loading of raw feeds into the operational tables, the operational
views and procedures re-expressed as set-based DataFrame jobs, bulk and
streaming gate-scan boarding, and a data dictionary of the stored tables.
"""

__all__ = ["specs"]

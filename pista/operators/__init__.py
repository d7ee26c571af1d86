"""Set operators that Spark has no single built-in for.

Numbering in file order, running counters, first-row-per-key and key checks,
each composed from aggregations, joins and bounded windows.
"""

"""Lazy DataFrame transformations. None of them reads from storage, writes output or collects rows.

Operators on weekly series take ``keys``, the columns that identify a series, so one job handles every
region or municipality. Raw rows are always partially aggregated by week before being partitioned by
series, so even a municipality with a third of all rows causes no skew in window functions.
"""

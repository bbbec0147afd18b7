"""Reports over Silver, Gold and event data, implemented as DataFrame transformations.

Time-series reports pre-aggregate to hourly or daily grain. Each window partition therefore holds
one row per period, regardless of how many input rows a facility, customer or ticket has.
"""

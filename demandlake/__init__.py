"""demandlake: a Spark-native lakehouse for taxi trip records.

It lands monthly trip files, aligns their drifting layouts to one schema, applies validity rules while
counting what they reject, writes a month-partitioned clean table, and derives demand, revenue and fee
metrics that compare pickup demand before and after a policy start date.

Everything is a lazy ``DataFrame -> DataFrame`` step built from Spark's own functions; only the jobs in
:mod:`demandlake.jobs` and the stream runners in :mod:`demandlake.streaming` run actions.
"""

__version__ = "0.1.0"

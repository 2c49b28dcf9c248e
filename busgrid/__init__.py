"""busgrid: bus GPS analytics on Spark DataFrames.

Raw on-board-unit messages and route tables go in; the jobs index positions on a
metric grid, cut each vehicle's track into sessions and one-way trips, match the
trips to the stops of their route, fill in the stop times the GPS missed, and
report the wait between buses at each stop and the hourly delay rate of each
stop-to-stop link.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own functions, so Catalyst plans the whole chain and no row passes through the
Python driver.
"""

from busgrid.params import Params

__all__ = ["Params"]

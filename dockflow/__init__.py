"""dockflow: bike-share station analytics as Spark DataFrame jobs.

Ride exports become typed rides, rides become station profiles, stations are
placed in borough zones and clustered, a boosted-tree model predicts station
demand, and the scored stations feed rebalancing and revenue reports.  Every
step is a plain function from DataFrames to a DataFrame, so Catalyst plans the
whole chain and the work is spread over the cluster.

Sub-packages:

- ``sources``    typed readers for ride exports, raw CSV lines, zones and tariffs
- ``functions``  column expressions: distance, time parsing, labels, normal quantiles
- ``operators``  station profiles, spatial joins, statistics, ranking, rebalancing, revenue
- ``models``     train/test split, features, clustering and the demand model (MLlib)
- ``plans``      end-to-end jobs that read tables from a folder and compose operators
- ``store``      tables and models built once and reused while their inputs stay the same
- ``streaming``  Structured Streaming jobs for ride deliveries and landing CSV files
"""

__version__ = "0.2.0"

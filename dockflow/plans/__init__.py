"""End-to-end jobs.

Each public function takes a SparkSession and the folder holding the input
tables (``ride_history``, ``ride_current``, ``ride_csv_lines``,
``zone_shapes``, ``ride_tariff`` as Parquet) and returns a DataFrame.  Jobs
that publish tables write them below the session's checkpoint folder.
"""

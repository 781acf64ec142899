"""Job entry points.

Every job takes a Spark session, ``data_dir`` (the input table directory) and optionally
``target`` (the warehouse directory; a new scratch directory by default), and returns a
DataFrame.
"""

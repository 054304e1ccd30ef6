"""Spark-native analysis of geolocated, timestamped incident records.

The package cleans raw incident extracts, tags every located incident with the
postal zones that contain it, reads and writes zone layers as shapefile sets,
reports counts by zone, category and time, merges daily correction feeds, and
trains an arrest classifier. Every job is a DataFrame plan that Spark
partitions, shuffles and optimises; Python runs only as small per-batch helpers.
"""

__version__ = "0.1.0"

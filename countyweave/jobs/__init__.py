"""Runnable jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output take an ``output_dir``, then read the written data back and return it. If it is
omitted, they write to a new directory in the cluster's shared scratch space.
"""

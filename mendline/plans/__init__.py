"""Predefined plans: each takes ``(spark, data_dir)``, runs a job or report over the tables in ``data_dir`` with the
default settings, and returns the result. Output files go to a new folder under the cluster's checkpoint directory.

``sql/`` contains plain SQL reference queries for most plans, which the tests compare the results against.
"""

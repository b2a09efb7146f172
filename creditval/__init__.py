"""creditval: back-testing of credit-risk models (PD, LGD, EAD/CCF) on Spark.

Functions take and return DataFrames, so every check composes with the rest
of a Spark job and scales with the cluster.
"""

__version__ = "0.1.0"

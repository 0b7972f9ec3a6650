"""Column expressions used across the jobs; all are built-in Spark expressions."""

from fleetlake.functions.columns import *  # re-export the public column functions

"""Predictions and scores, with features built in Spark SQL and models fitted by MLlib."""

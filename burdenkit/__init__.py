"""burdenkit: population-based health indicator analytics on Spark.

The package cleans indicator feeds and census releases, models them as star
schemas, attaches the population behind every observation, turns rates into
estimated counts and ranks the results. It also profiles tables and screens
features. Every operator is a function from DataFrames to DataFrames, so the
work runs on Spark and scales with the cluster.
"""

__version__ = "0.1.0"

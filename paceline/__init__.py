"""paceline: activity-tracking warehouse and training analytics on Spark.

Raw activity rows (from the activity API and from bulk CSV exports) are
cleaned into a staged table, kept as a fact table and a per-athlete calendar,
and turned into training reports: lifetime and monthly totals, gap-filled
weekly and monthly grids, rolling pace and heart-rate trends, heatmaps,
training-load models and data-quality checks.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst plans the whole job and the work spreads over the
cluster.  ``paceline.plans.jobs`` binds the operators to table folders.
"""

__version__ = "0.1.0"

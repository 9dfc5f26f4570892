"""staffcast: department headcount panels, features and request models on Spark.

The library turns hiring requests, provider activity and stored provider
registry answers into a dense department-by-month panel, derives
gap-filled moving-average and trend features from it, screens every
feature against time-shifted request labels, and trains, tunes and
explains classifiers that predict which departments will ask for
headcount and when.  Every step is a Spark DataFrame or MLlib job.
"""

__all__ = ["session"]

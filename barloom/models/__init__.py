"""Up/down classifiers, trained for all series in one job.

Spark groups the rows, counts the votes and scores the results. NumPy handles only the dense linear algebra
within a task: Newton steps and distance computations.
"""

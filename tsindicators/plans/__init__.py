"""Jobs: each reads the stored tables under a base directory and returns a DataFrame.

Every job takes ``(spark, base_dir, **parameters)``; the optional ``*_SQL``
constants beside a job state the same result in plain SQL over the tables,
registered as views under their names, and serve as its test oracle.
"""

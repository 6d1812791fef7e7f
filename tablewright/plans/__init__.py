"""Jobs: operators bound to named tables under a folder.

Each public job takes ``(spark, root, **parameters)``, where ``root`` is the
folder holding the tables, and returns a DataFrame.
"""

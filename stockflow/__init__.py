"""Bulk stock posting and stock analytics on Spark DataFrames.

Tables of documents, lines, batches and commands go in; reports, new table
versions and tables of rejections come out. See the README for the job list.
"""

__version__ = "0.1.0"

"""airsift: air-quality sensor readings, cleaned, loaded, reported and monitored with Spark.

Subpackages:

- ``functions``: column expressions (name clean-up, time parsing, value coercion, exact means).
- ``sources``: readers of the input tables and CSV files, and atomic folder-table commits.
- ``operators``: DataFrame-to-DataFrame steps (cleaning, feed extraction, conforming, reports,
  monitor events).
- ``plans``: complete jobs over a folder of input tables.
- ``streaming``: Structured Streaming forms of the feed, cleaning and monitor jobs.

``python -m airsift`` runs the jobs from the command line (extract, clean, load, export,
report, monitor).
"""

__version__ = "0.1.0"

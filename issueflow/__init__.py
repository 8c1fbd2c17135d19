"""issueflow: export and migrate issue-tracker data with Spark.

The library works on landed REST responses of an issue tracker (issue fetches,
project listings, the field catalog, project documents and user directory
lookups) and turns them into size-budgeted JSON batch files for migration.
Every step is a DataFrame-to-DataFrame function, so the same code runs on a
laptop and on a large cluster.
"""

from issueflow.config import ExportConfig

__all__ = ["ExportConfig"]

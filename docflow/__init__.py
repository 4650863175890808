"""docflow: document-collection ETL and recommender dataset preparation on Spark.

The library moves document data between files and collections (JSON Lines, CSV,
Parquet-backed collections, JDBC), reshapes it (rename, project, label, join,
flatten) and derives the interaction, item and user datasets a recommender
trains on, plus the monitoring and analytics reports built on them.

Every public function takes and returns Spark DataFrames (or paths), so the
work is planned by Catalyst and runs on the cluster; nothing is collected to
the driver except small, bounded summaries.
"""

__all__ = [
    "functions",
    "operators",
    "plans",
    "sinks",
    "sources",
    "streaming",
]

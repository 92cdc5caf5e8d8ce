"""tessera: similarity search, association rules and recommendation over rating tables,
plus link harvesting into sparse entity profiles, as composable Spark DataFrame jobs.

Every public function takes DataFrames (or a SparkSession and paths) and returns a lazy
DataFrame; nothing is collected to the driver except bounded catalog values and counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""courtside: college-basketball matchup analytics on Spark.

From raw game logs, rankings, seeds and coaching records the library builds
team-season features, pairwise matchup tables, walk-forward validated win
probability models, diagnostic reports and knockout-bracket tables for every
season at once. Every operator takes and returns Spark DataFrames; models are
MLlib estimators fitted on distributed DataFrames.
"""

from courtside.schemas import FEATURES, DIFF_FEATURES, RAW_TABLES

__all__ = ["FEATURES", "DIFF_FEATURES", "RAW_TABLES"]

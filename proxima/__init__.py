"""proxima: proximity analytics on large sets of 2-D points, built on Spark DataFrames.

Two point tables, R (rail vertices) and S (area landmarks), arrive as raw text lines. The library
parses them leniently, joins them by planar distance on a padded grid, and answers counting
questions over the matches: how many R-S pairs lie within a threshold (Query A), which R points
have more than k S neighbors (Query B), and many variants, sweeps, quality reports, change-feed
merges and streaming versions of the same.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

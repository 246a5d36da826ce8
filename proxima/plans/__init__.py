"""Named queries and jobs over a data set folder, each a function of (spark, folder)."""

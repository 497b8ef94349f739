"""Analysis of trading volume, whose long-tailed distribution is poorly summarized by a mean."""

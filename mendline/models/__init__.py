"""Models that refine the rule-based defaults. Each is trained on Spark, saved, and reloaded for scoring."""

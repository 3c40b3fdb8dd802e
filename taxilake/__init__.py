"""taxilake: Spark-native pipelines for city taxi trip records.

The package ingests monthly trip files whose schemas drift, stages and
deduplicates them, builds a star schema (trip facts, zone and vendor
dimensions, a monthly revenue mart), keeps tables current with append,
merge, high-water and time-window loads, checks data quality, and answers
revenue and usage questions.

Every step is a function from DataFrames to a DataFrame, so Catalyst plans a
whole pipeline at once; writers are the only places where jobs run.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]

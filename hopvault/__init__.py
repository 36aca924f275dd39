"""A Spark-native lake for periodic snapshots of a keyed directory.

Snapshots of a paged JSON source are landed by date, gated by data-quality
checks, diffed into a bronze table with soft deletes, modelled as a
country-partitioned star (silver) and counted per country and type (gold).
History, profiling, exploration and streaming jobs work on the same data.
"""

__version__ = "0.1.0"

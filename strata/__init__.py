"""strata: configuration-driven bronze -> silver -> gold pipelines for card
transactions on Apache Spark, with fault injection for testing the cleaning
rules and a distributed fraud classifier trained from the refined layer.

Modules
-------
functions  Column expressions shared by the operators (ranking order, hashing,
           parsing, numerics).
sources    File and table I/O: landing-file reads with lineage, CSV export,
           catalog tables with atomic replace and schema widening.
operators  DataFrame -> DataFrame building blocks: quality filters,
           deduplication, merges, metrics, profiles, fault injection,
           features and the neural scorer.
plans      End-to-end jobs: bronze ingestion, incremental silver refinement,
           gold rebuilds, configuration handling, reports and training.
streaming  Structured Streaming versions of ingestion, refinement and metrics.
"""

__version__ = "0.1.0"

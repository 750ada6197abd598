"""featurelab: feature learning, topic finding, word vectors, series and model ensembles on Spark.

Layout:
  sources/    readers and writers of the input tables, text files and registries
  functions/  Column expressions (array maths, seeded draws, indexing helpers)
  operators/  DataFrame -> DataFrame building blocks, one module per domain
  plans/      the named jobs: each takes (spark, base_dir) and returns a DataFrame
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

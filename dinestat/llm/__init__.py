"""Preparing a text corpus for model training: near-duplicate search, scans,
classifiers, mixing and sharding of documents, as Spark jobs."""

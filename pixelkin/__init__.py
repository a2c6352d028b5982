"""Perceptual image hashing and near-duplicate search on Apache Spark."""

__version__ = "0.1.0"

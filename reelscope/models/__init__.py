"""Models trained on the catalog. All passes over the data run in Spark."""

"""Models trained on the catalog with Spark ML."""

"""Models trained with Spark MLlib, each evaluated on a held-out fold."""

"""Models trained on lake or warehouse data and scored on Spark."""

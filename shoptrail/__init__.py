"""Clickstream data lake, session warehouse and e-commerce analytics on Apache Spark."""

"""Analytics on warehouse sessions and lake events beyond the daily KPIs."""

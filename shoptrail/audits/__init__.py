"""Data quality audits for records the daily jobs drop or accept, and issues they do not detect."""

"""Individual steps of the daily job, exposed as named queries for inspecting their output."""

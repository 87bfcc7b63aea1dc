"""Flow-threat analytics on Spark."""

"""Outputs: versioned Parquet folders that reruns replace without deleting."""

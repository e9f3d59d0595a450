"""Small helpers for shared storage, size checks and concurrent Spark jobs."""

"""Column expressions where Spark's defaults differ from what the jobs need."""

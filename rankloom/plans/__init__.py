"""Jobs that run multiple Spark actions: training, tuning, loading, exporting and publishing."""

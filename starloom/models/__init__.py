"""Models fitted on source data. Each job takes a SparkSession and the directory containing the raw tables."""

"""The warehouse jobs and reports. Each public job takes a SparkSession and
the folder holding the input tables and returns a DataFrame."""

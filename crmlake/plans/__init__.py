"""Batch jobs. Each takes a Spark session and the folder holding the
extract tables, and returns a DataFrame; jobs that publish a table write it
under a new folder and return what they wrote, read back."""

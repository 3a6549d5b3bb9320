"""End-to-end batch jobs over the tables in a source folder.

Each job takes a session and the folder holding the tables, runs the
whole plan (including its writes) and returns the result as a DataFrame,
usually the written output read back.
"""

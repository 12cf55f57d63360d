"""Readers and writers for the tables, files and stores that the jobs use."""

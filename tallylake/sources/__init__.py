"""Readers and writers for drop folders, day-partitioned tables, the summary and databases."""

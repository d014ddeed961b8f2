"""Batch jobs that read and write a lake. All are safe to rerun."""

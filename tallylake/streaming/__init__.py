"""Structured Streaming jobs that keep a lake up to date as data arrives.

Every job returns its started query. Without an ``interval`` the query processes the available data
and stops; with one, such as ``"5 minutes"``, it keeps running. A job's checkpoint and state live in
``<lake>/streams/<name>`` and must be backed up and restored together with the lake.
"""

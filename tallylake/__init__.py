"""Maintain an up-to-date summary of each customer's spend from daily CSV files of purchases."""

from tallylake.days import Day
from tallylake.lake import Lake
from tallylake.session import build_session

__all__ = ["Day", "Lake", "build_session"]

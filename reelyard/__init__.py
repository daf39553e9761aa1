"""Spark jobs that load, validate, update and analyse a movie catalogue and its audience data."""

from reelyard.session import build_session
from reelyard.sources.store import Store, open_tables

__all__ = ["Store", "build_session", "open_tables"]

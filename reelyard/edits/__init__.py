"""Bulk inserts, updates and deletes. Each creates new versions without modifying its input."""

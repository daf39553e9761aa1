"""Reproducible synthetic audience data of any size that satisfies all declared constraints."""

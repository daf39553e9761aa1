"""Audience analytics on viewings, ratings, comments and friendships."""

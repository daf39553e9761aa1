"""Domain-independent DataFrame operators that stay distributed under key skew."""

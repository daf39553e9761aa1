"""Views, lookups and reports on movies, genres and credits."""

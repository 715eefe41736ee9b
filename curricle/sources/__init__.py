"""Sources: landed response tables (batch and stream) and API fetchers."""

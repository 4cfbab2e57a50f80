"""Reading and writing tables, CSV exports and fitted models."""

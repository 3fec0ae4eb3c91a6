"""Storage layer: landing zones, stored tables, the catalog and scratch space."""

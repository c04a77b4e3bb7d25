"""End-to-end runs and the catalog of ready-made jobs."""

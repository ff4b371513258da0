"""End-to-end jobs and the named queries over a folder of tables."""

"""The table dependency graph and the jobs that load, build, refresh and serve the tables."""

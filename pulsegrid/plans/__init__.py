"""End-to-end jobs that combine operators and write their results to a directory."""

"""End-to-end jobs that take paths, compose operators, write output and publish it on success."""

"""Model dependency graph analysis using iterative joins."""

"""End-to-end jobs that chain operators, write their results to a destination and can be rerun."""

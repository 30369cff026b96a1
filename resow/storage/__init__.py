"""Storage layer: the output store and scratch space on shared storage."""

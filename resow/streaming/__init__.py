"""Tables updated incrementally by Structured Streaming as orders and contacts arrive."""

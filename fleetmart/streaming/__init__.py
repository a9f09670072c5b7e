"""Tables updated incrementally from the raw stream."""

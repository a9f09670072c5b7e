"""The star schema, implemented as pure DataFrame transformations."""

"""Proximity search, clustering and route planning for riders, repair crews and redistribution trucks."""

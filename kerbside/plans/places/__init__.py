"""Geospatial reports: nearest-neighbour searches, demand hotspots, outlet locations and rider positioning."""

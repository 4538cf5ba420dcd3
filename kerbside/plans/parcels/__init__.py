"""Parcel reports built from delivery requests and their state log."""

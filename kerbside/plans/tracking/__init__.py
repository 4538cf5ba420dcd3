"""Reports built from rider GPS pings: distances, stops, trips and maps."""

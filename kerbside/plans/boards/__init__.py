"""Live dispatch boards: persisted tables with one row per order, rider, parcel or ticket."""

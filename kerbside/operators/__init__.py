"""Generic DataFrame operators with no delivery-specific logic. Each stays parallel under heavy key skew."""

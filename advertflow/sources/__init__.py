"""Input tables with declared schemas, and stored output tables."""

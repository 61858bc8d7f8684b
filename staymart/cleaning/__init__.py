"""Clean raw CSV values into the typed listings, calendar and reviews tables."""

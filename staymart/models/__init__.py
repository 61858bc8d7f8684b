"""Machine learning models for price, occupancy, demand and guest behaviour."""

"""Graph algorithms on taxi zones. Trips are aggregated into edges up front, and all iterations run on those edges."""

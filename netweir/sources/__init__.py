"""I/O for the landing zone, the store, exports and scratch storage."""

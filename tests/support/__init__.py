"""Shared test data builders and brute-force reference implementations. All generated data is synthetic."""

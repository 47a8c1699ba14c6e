"""Structured Streaming jobs: the audit monitor, brute-force alerts and live booking and revenue tables."""

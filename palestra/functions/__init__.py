"""Reusable column expressions and the shared de-duplication rules."""

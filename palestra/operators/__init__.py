"""The gym analyses, extracts, audits, change handling and backups, as DataFrame functions."""

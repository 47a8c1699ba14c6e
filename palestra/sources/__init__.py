"""Readers and loaders: typed gym tables, landing CSV lines and Excel workbooks."""

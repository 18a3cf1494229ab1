"""Column-level helpers: JSON decoding, keyed random draws and vector arithmetic."""

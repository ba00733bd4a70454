"""File and table I/O."""

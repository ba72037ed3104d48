"""Report files and run folders."""

"""Jobs that publish files and write tables."""

"""Jobs that read a folder of raw tables and run operators end to end."""

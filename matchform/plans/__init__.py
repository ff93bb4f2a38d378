"""End-to-end jobs.  Each takes a session and a folder of landed tables."""

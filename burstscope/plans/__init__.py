"""End-to-end jobs over the review tables, one function per published query."""

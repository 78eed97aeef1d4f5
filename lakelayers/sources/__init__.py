"""Reading landed tables and reading or writing the lake."""

"""End-to-end jobs. Each takes a session and the folder holding the review tables and returns
the result as a DataFrame; nothing runs until the caller acts on it."""

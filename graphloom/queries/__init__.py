"""Named jobs over a folder of stored tables.

Each function takes a session and the folder holding the `<table>.parquet`
files and returns a DataFrame; jobs that write outputs put them in a fresh
run folder under the session's work root (see `graphloom.session`).
"""

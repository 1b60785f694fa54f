"""Sources and sinks: stored tables, tab-separated text files and their writers."""

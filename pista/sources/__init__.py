"""Sources and sinks: stored tables, raw feed files, reject files and exports."""

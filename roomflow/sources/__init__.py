"""Sources and sinks: table scans, CSV lines, message folders and the count store."""

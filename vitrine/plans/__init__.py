"""Jobs bound to a folder of exported tables, runnable by name."""

"""Generic DataFrame operators: quality rules, change data capture, event-time replay,
metrics, governance transforms and table layout."""

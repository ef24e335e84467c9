"""DataFrame operators: joins, windows, sessions, ordered scans, lateness, reshaping."""

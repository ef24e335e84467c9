"""Column-level building blocks: time parsing, word splitting, text columns."""

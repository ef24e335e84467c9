"""Writers: text folders, per-partition writers and message publishing."""

"""Writers: the aggregate table, the raw archive and the quarantine of rejected records."""

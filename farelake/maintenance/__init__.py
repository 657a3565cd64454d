"""Maintenance jobs for a loaded lake: reissued files, merges, zone name updates, quarantine and compaction."""

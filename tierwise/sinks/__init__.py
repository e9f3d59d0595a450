"""Writers for reports and incrementally loaded tables."""

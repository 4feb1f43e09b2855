"""I/O for CSV exports, stored tables and the cluster's shared scratch directory."""

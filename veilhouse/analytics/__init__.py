"""Reports that validate loading and masking of the purchasing tables."""

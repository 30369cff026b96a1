"""Product lifecycle, reach and succession."""

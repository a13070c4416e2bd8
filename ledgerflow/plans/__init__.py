"""Jobs over a table root and the publishing chain."""

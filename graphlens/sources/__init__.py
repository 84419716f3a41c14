"""sources of graphlens."""

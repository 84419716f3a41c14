"""functions of graphlens."""

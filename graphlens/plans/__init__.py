"""plans of graphlens."""

"""DataFrame-to-DataFrame operators of the station analysis."""

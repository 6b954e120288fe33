"""Jobs that read source tables and compose operators end to end."""

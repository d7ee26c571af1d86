"""Jobs: the views, procedures, loads and dictionary as DataFrame plans."""

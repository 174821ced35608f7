"""Labor cost by shift, site, team and person."""

"""Read-only reports on users, sites, proxy capacity and data quality."""

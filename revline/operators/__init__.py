"""DataFrame operators: staging, rollups, marts, reports, quality, resolution,
account context and outreach drafting."""

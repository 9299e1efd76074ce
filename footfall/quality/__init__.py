"""Data quality checks for exports, deliveries, traffic and marts. Issues are reported, not raised."""

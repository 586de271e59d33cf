"""Reports on sales, customers, the app and purchasing that go beyond the KPI tables."""

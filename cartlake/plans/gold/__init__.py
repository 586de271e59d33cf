"""Gold layer: KPI tables aggregated to the grain used by dashboards."""

"""SCD Type 2 histories of customers, orders and tickets, and the queries that depend on them."""

"""A small shop dataset that can be verified by hand, with one of each data quality issue."""

SUNDAY = "2026-01-04"
MONDAY = "2026-01-05"
TUESDAY = "2026-01-06"

# Synthetic bronze rows; omitted columns are null.
SHOP = {
    "customers": [
        {
            "source_row_id": 1,
            "user_id": "ana",
            "segment": "nuevo",
            "updated_at": TUESDAY,
        },
        (
            2,
            "ana",
            "Ana",
            "ana@shop.example",
            "007",
            "Lima",
            "mx",
            SUNDAY,
            " VIP",
            SUNDAY,
        ),
        {
            "source_row_id": 3,
            "user_id": "ben",
            "segment": "inactivo",
            "email": "ben.example",
        },
        {"source_row_id": 4, "email": "nobody"},
    ],
    "products": [
        {"sku": "mug", "price": "5.00", "status": "Discontinued "},
        {"sku": "relisted", "price": "9.00", "created_at": SUNDAY},
        {"sku": "relisted", "price": "-1.00", "created_at": MONDAY},
        {"sku": "unpriced"},
    ],
    "orders": [
        (1, "sold", "ana", SUNDAY, "webb", "pending", "10.00", SUNDAY),
        (1, "sold", "ana", SUNDAY, "webb", "Delivered", "10.00", "2026-01-05 12:00"),
        (2, "twice", "ana", MONDAY, "app", "shipped", "0.01", MONDAY),
        (3, "twice", "ana", MONDAY, "AAP", "shipped", "0.02", MONDAY),
        (4, "undone", "ben", MONDAY, "web", "cancelled", "99.00", MONDAY),
        (5, "unclear", "ben", MONDAY, "web", None, "99.00", MONDAY),
        (6, "stray", "ANA", MONDAY, "web", "pending", "99.00", MONDAY),
        (7, "erased", "ana", MONDAY, "web", "pending", "99.00", MONDAY),
        (7, None, "ana", MONDAY, "web", "pending", "99.00", TUESDAY),
    ],
    "order_items": [
        ("good", "sold", "mug", 2, "5.00", SUNDAY),
        ("doubled", "twice", "mug", 1, "5.00", MONDAY),
        ("cascaded", "stray", "mug", 1, "5.00", MONDAY),
        ("unlisted", "sold", "relisted", 1, "5.00", SUNDAY),
        ("free", "sold", "mug", 0, "0.00", SUNDAY),
    ],
    "payments": [
        ("e1", "p1", "sold", "cash", "10.00", "pending", "approved", SUNDAY),
        ("e1", "p1", "sold", "cash", "10.00", "pending", "approved", SUNDAY),
        ("e2", "p2", "twice", "cash", "0.03", "pending", "approved", MONDAY),
        (None, "p2", "twice", "cash", "0.03", "approved", "refunded", TUESDAY),
        (None, "p3", "sold", "pse", "1.00", None, "pending", SUNDAY),
        ("e3", "p4", "erased", "pse", "99.00", None, "pending", MONDAY),
    ],
    "support_tickets": [
        {"ticket_id": "asked", "order_id": "sold", "customer_id": "ben"},
        {"ticket_id": "lost"},
    ],
}

"""Generate a small test archive dense in ties, nulls, duplicates and boundary timestamps.

Values are sampled from small pools, so collisions that are rare in real data occur frequently.
All data, including the malformed text, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(10, 2)

# Timestamps at and around the replay cutoffs, including exactly one hour and one day later.
TIMESTAMPS = [
    datetime.fromisoformat(day) + timedelta(seconds=offset)
    for day in ("2025-03-30", "2025-10-01", "2026-01-01", "2026-04-01", "2026-06-01")
    for offset in (-7 * 86400 - 1, -1, -0.25, 0, 3600, 86400)
]
AMOUNTS = [
    None,
    *map(Decimal, ("-3.10", "0.00", "0.01", "0.02", "7.50", "19.99", "99999999.99")),
]
TEXT_VALUES = [
    None,
    "",
    " ",
    "a",
    "B",
    "é",
    "～",
    "😀",
    'say "hi", \\n',
    "two\nlines\r\n",
    "#x\r",
    '"',
]
EMAILS = [
    None,
    "",
    "a@b.c",
    " A@B.c ",
    "a@b.c\n",
    "a@b",
    "a b@c.d",
    "a@@b.c",
    "ñ@x.y.z",
]
COUNTRIES = [
    None,
    "",
    " col",
    "méxico",
    "México",
    "Chile\t",
    "PE",
    " Bolivia",
    "Bolivia",
]
ORDER_STATUSES = [
    None,
    "pending",
    "delivered",
    "delivered",
    "DELIVERED ",
    " Cancelled",
    "x\t",
]
PAYMENT_STATUSES = [
    None,
    "pending",
    "approved",
    "approved",
    "APPROVED",
    *["rejected"] * 4,
]
EVENT_TYPES = [
    None,
    "search",
    *["product_view", "add_to_cart", "checkout", "purchase"] * 2,
]


def write_edge_case_archive(output_dir, seed=0):
    """Write all raw tables to ``output_dir`` as Parquet and return its path."""
    rng = random.Random(seed)
    tables = {
        **_generate_entities(rng),
        **_generate_erp_exports(rng),
        "clickstream_messages": _generate_messages(rng),
        "product_csv_lines": _generate_catalogue(rng),
        "source_deletions": _generate_deletions(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_skewed_ids(prefix, count):
    """Return a (type, values) ID spec with one hot key, its malformed variants and nulls."""
    hot_key = f"{prefix}-0"
    invalid_ids = [None] * (1 + count // 20) + ["", hot_key.lower(), f"{hot_key} "]
    return (
        TEXT,
        [f"{prefix}-{n}" for n in range(count)]
        + [hot_key] * (count // 4)
        + invalid_ids,
    )


def _generate_table(rng, num_rows, **columns):
    arrays = {
        name: pa.array(rng.choices(choices, k=num_rows), data_type)
        for name, (data_type, choices) in columns.items()
    }
    table = pa.table(arrays)
    return pa.concat_tables([table, table.slice(0, num_rows // 10)])


def _generate_arrivals(rng, num_rows, **columns):
    """Generate rows whose ``arrived_at`` is at or after the timestamp in the last given column."""
    table = _generate_table(rng, num_rows, **columns)
    arrival_times = [
        rng.choice(
            [
                ts
                for ts in [*TIMESTAMPS, *[event_ts] * 20]
                if ts and ts >= (event_ts or ts)
            ]
        )
        for event_ts in table.columns[-1].to_pylist()
    ]
    return table.append_column("arrived_at", pa.array(arrival_times, TIME))


def _generate_entities(rng):
    time_spec = (TIME, [None, *TIMESTAMPS])
    amount_spec = (MONEY, AMOUNTS)
    text_spec = (TEXT, TEXT_VALUES)
    customers = _generate_table(
        rng,
        110,
        user_id=_make_skewed_ids("C", 40),
        name=text_spec,
        email=(TEXT, EMAILS + [f"u{n}@x.y" for n in range(60)] + [None] * 60),
        phone=(TEXT, [f"00{n}" for n in range(60)] + [None, ""] * 90),
        city=text_spec,
        country=(TEXT, COUNTRIES),
        signup_date=time_spec,
        segment=(TEXT, [None, "vip", " VIP", "nuevo", "EN REVISIÓN"]),
        updated_at=time_spec,
    )
    source_row_ids = pa.array(rng.sample(range(1000), len(customers)))
    return {
        "raw_customers": customers.add_column(0, "source_row_id", source_row_ids),
        "raw_products": _generate_table(
            rng,
            90,
            sku=_make_skewed_ids("S", 20),
            name=text_spec,
            category=(TEXT, [None, "hogar", "Hogar"]),
            price=amount_spec,
            description=text_spec,
            status=(TEXT, [None, " Active", "discontinued"]),
            created_at=(TIME, [None, *TIMESTAMPS[13:17]]),
        ),
        "raw_orders": _generate_arrivals(
            rng,
            700,
            source_row_id=(pa.int64(), [*range(-5, 200), *[7] * 60]),
            order_id=_make_skewed_ids("O", 80),
            user_id=_make_skewed_ids("C", 48),
            order_date=time_spec,
            channel=(TEXT, [None, "", "web", " WEBB", "aap", "web\t", " TELÉFONO"]),
            status=(TEXT, ORDER_STATUSES),
            total=amount_spec,
            updated_at=time_spec,
        ),
        "raw_order_items": _generate_arrivals(
            rng,
            600,
            order_item_id=_make_skewed_ids("I", 300),
            order_id=_make_skewed_ids("O", 90),
            sku=_make_skewed_ids("S", 22),
            quantity=(pa.int32(), [None, -1, 0, 1, 1, 2, 3, 2**31 - 1]),
            unit_price=amount_spec,
            created_at=time_spec,
        ),
        "raw_payments": _generate_arrivals(
            rng,
            900,
            event_id=_make_skewed_ids("E", 700),
            payment_id=_make_skewed_ids("P", 120),
            order_id=_make_skewed_ids("O", 90),
            method=(TEXT, [None, "cash", "CASH", "pse"]),
            amount=amount_spec,
            previous_status=(TEXT, PAYMENT_STATUSES),
            new_status=(TEXT, PAYMENT_STATUSES),
            event_timestamp=time_spec,
        ),
        "raw_support_tickets": _generate_arrivals(
            rng,
            300,
            ticket_id=_make_skewed_ids("T", 70),
            order_id=_make_skewed_ids("O", 90),
            subject=text_spec,
            body_text=(TEXT, [*TEXT_VALUES, "largo " * 6000]),
            status=(TEXT, [None, "open", " In_Progress", "RESOLVED", "closed "]),
            customer_id=_make_skewed_ids("C", 48),
            created_at=time_spec,
            updated_at=time_spec,
        ),
    }


def _generate_deletions(rng):
    record_ids = [
        *_make_skewed_ids("I", 300)[1],
        *_make_skewed_ids("E", 700)[1],
        *_make_skewed_ids("T", 70)[1],
    ]
    return _generate_table(
        rng,
        900,
        table_name=(
            TEXT,
            ["orders", "order_items", "payments", "support_tickets", "Orders"],
        ),
        source_row_id=(pa.int64(), [None, *range(-5, 400)]),
        record_id=(TEXT, record_ids),
        deleted_at=(TIME, TIMESTAMPS),
    )


def _generate_erp_exports(rng):
    vendors = [
        {
            "vendor_id": vendor_id,
            "vendor_name": rng.choice(TEXT_VALUES),
            "country": rng.choice(COUNTRIES),
            "payment_terms_days": rng.choice([None, 0, 30]),
            "is_blocked": rng.choice([None, True, False]),
            "export_date": export_date,
        }
        for export_date in (date(2025, 12, 31), date(2026, 1, 1), date(2026, 1, 10))
        for vendor_id in rng.sample(range(10), 7)
    ]
    data_types = [pa.int64(), TEXT, TEXT, pa.int32(), pa.bool_(), pa.date32()]
    schema = pa.schema(zip(vendors[0], data_types, strict=True))
    return {
        "erp_vendor_exports": pa.Table.from_pylist(vendors + vendors[-3:], schema),
        "erp_purchase_orders": _generate_table(
            rng,
            400,
            po_number=(pa.int64(), range(20)),
            po_line=(pa.int64(), [10, 20, 30]),
            vendor_id=(pa.int64(), [None, *range(11)]),
            sku=_make_skewed_ids("S", 22),
            quantity=(pa.int32(), [None, 1, 12]),
            unit_cost=(MONEY, AMOUNTS),
            status=(TEXT, [None, "created", "received", "Received"]),
            is_deleted=(pa.bool_(), [None, True, False]),
            changed_at=(TIME, TIMESTAMPS[::10]),
            export_no=(pa.int32(), [1, 6, 7, 12]),
        ),
    }


def _generate_messages(rng):
    start = datetime(2026, 6, 30, 18)
    received_times = [
        start + timedelta(minutes=5 * rng.randrange(150)) for _ in range(500)
    ]
    messages = [(ts, _generate_payload(rng, ts)) for ts in received_times]
    messages += [
        (ts + timedelta(minutes=rng.choice([0, 5, 60, 65])), p)
        for ts, p in messages[:150]
    ]
    return pa.table(
        {
            "kafka_offset": [n // 2 for n in range(len(messages))],
            "kafka_partition": [n % 2 for n in range(len(messages))],
            "kafka_timestamp": pa.array([ts for ts, _ in messages], TIME),
            "message_key": pa.nulls(len(messages), TEXT),
            "message_value": pa.array(
                [payload for _, payload in messages], pa.binary()
            ),
        }
    )


def _generate_payload(rng, received_at):
    clock_skew = rng.choice([0, 0, -1800, -3600, -3601, 300, 301, 1e7])
    event_ts = received_at + timedelta(seconds=clock_skew)
    iso_timestamps = [
        f"{event_ts.isoformat()}Z",
        f"{(event_ts - timedelta(hours=5)).isoformat()}-05:00",
    ]
    event = {
        "event_id": rng.choice([None, 17, *(f"CE-{n}" for n in range(40))]),
        "event_timestamp": rng.choice(
            [None, "ayer", event_ts.isoformat(), *iso_timestamps * 10]
        ),
        "user_id": rng.choice(_make_skewed_ids("C", 12)[1]),
        "session_id": rng.choice(_make_skewed_ids("V", 20)[1]),
        "event_type": rng.choice(EVENT_TYPES),
        "sku": rng.choice([*TEXT_VALUES, True, {"a": [1]}]),
        "SKU": "ignored",
        "extra": {"sku": "nested"},
    }
    payload = json.dumps(
        event, separators=(",", ":"), ensure_ascii=rng.random() < 0.5
    ).encode()
    malformed = [
        None,
        b"",
        payload[:-1],
        payload[:70],
        payload + b"}",
        b"[" + payload + b"]",
        b"\xff" + payload,
    ]
    return payload if rng.random() < 0.9 else rng.choice(malformed)


def _generate_catalogue(rng):
    texts = [
        "",
        '""',
        "a",
        " a ",
        "\\",
        '"a,b"',
        '"12"" \\"',
        '""""',
        *["é"] * 30,
        'a"b',
        '"a"b',
    ]
    prices = ["", "5", "-7.125", "+.5", "5.", '"1.005"', "99999999.994"]
    prices += ["99999999.995", "1e2", " 1"]
    timestamps = [
        "",
        *["2024-02-29 23:59:59"] * 6,
        "2025-02-29 00:00:00",
        "2025-1-1 00:00:00",
    ]
    lines = [
        ",".join(
            map(rng.choice, [texts, texts, texts, prices, texts, texts, timestamps])
        )
        for _ in range(300)
    ]
    long_line = 'a,b,c,1,"' + 'x,""' * 20_000 + '",d,'
    lines += ["", " ", "a,b", ",,,,,,", ",,,,,,,", 'a,b,c,1,"open', long_line, lines[1]]
    return pa.table(
        {
            "file_name": [f"part-{n % 2}.csv" for n in range(len(lines))],
            "line_no": [n // 2 + 1 for n in range(len(lines))],
            "line_text": lines,
        }
    )

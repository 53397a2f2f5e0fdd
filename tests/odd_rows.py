"""Small input tables of edge-case rows. All data is synthetic, including the corrupt text and personal details."""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import event, make_sale
from tillworks.schemas import SALE

NAN, INF = float("nan"), float("inf")
LABELS = [
    None,
    "",
    " ",
    "Online",
    " oNLINE ",
    "in-STORE",
    "Sports\t",
    "décor & gifts",
    'a,"b"\nc',
    "MoMo",
    "😀 x",
]
TIMES = [
    None,
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 31, 6),
    datetime(2024, 4, 7, 21),
]


def _generate_edge_case_sale(choice, transaction_id):
    return make_sale(
        transaction_id,
        sale_timestamp=choice(TIMES),
        customer_id=choice(
            [
                None,
                "",
                "CUST0000001",
                " cust0000001",
                "cust2",
                "CUST2 ",
                "CUST3",
                "CUST4",
                "CUST5",
            ]
        ),
        product_id=choice([None, "P1", " p1", "P2"]),
        store_id=choice([None, "", "S1", "s1 ", "S2"]),
        unit_price_ghs=choice(
            [
                None,
                NAN,
                INF,
                -INF,
                0.0,
                0.5,
                -20.0,
                50.0,
                50.0,
                125.0,
                125.0,
                500.0,
                2000.01,
            ]
        ),
        quantity=choice([None, 0, -1, 1, 1, 1, 4, 5]),
        discount_pct=choice([None, NAN, -0.05, 0.0, 0.0, 0.0, 0.2, 0.25, 1.0, 5.0]),
        cost_ratio=choice([None, INF, 0.451, 0.6, 1.3]),
        **{
            name: choice(LABELS)
            for name in (
                "product_name",
                "category",
                "region",
                "channel",
                "payment_method",
            )
        },
    )


def _generate_deliveries(choice):
    ids = [None, "", "t1", "T1 ", "T" * 21, *(f"T{i}" for i in range(0, 600, 12))]
    overrides = [
        {"quantity": 40000},
        {"store_id": "S12345678"},
        {"product_name": "😀" * 50},
        {"cost_ratio": 200.0},
    ]
    batch_dates = [date(2025, 1, 2), date(2025, 1, 3), date(2025, 1, 9)]
    rows = [
        _generate_edge_case_sale(choice, choice(ids))
        | choice([{}] * 8 + overrides)
        | {"batch_date": day}
        for day in sorted(batch_dates * 40)
    ]
    rejected_batch_row = make_sale(None, batch_date=date(2025, 1, 5))
    whitespace_duplicates = [
        make_sale(transaction_id, batch_date=batch_dates[0])
        for transaction_id in ("PAD", "PAD ")
    ]
    return rows + rows[::7] + [rejected_batch_row] + whitespace_duplicates


def _generate_extract_lines(choice):
    def generate_line():
        fields = [
            choice(["", "A", "a", "B", "C", "D", "E", "#F"]),
            choice(
                ["2025-01-06 08:02:00"] * 9
                + ["", "2025-02-30 10:00:00", "2025-1-6 8:02:00"]
            ),
            *(
                "C1",
                "P1",
                choice(
                    [
                        "Cap",
                        "Cap",
                        '"Cap, 12"""',
                        " Cap\\ ",
                        '""',
                        '"a,\rb"',
                        'bare"quote',
                    ]
                ),
            ),
            *("Sports\t", "", "Online", "Cash"),
            choice(["1.5"] * 5 + ["1.50", "", "NaN", '"12,50"', "1.5d"]),
            choice(["2"] * 9 + ["-1", "", "2.5", "3000000000"]),
            *("0.0", "SP1", choice(["S1"] * 6 + ["", "S1,extra"])),
        ]
        return choice(
            [",".join(fields)] * 9
            + ["", " ", ",".join(SALE), ",".join(fields[:9]), 'A,"open']
        )

    file_names = [
        "sales_raw_1.csv",
        "sales_raw_2 [a+b%20].csv",
        "sales_raw_0.csv",
        "sales_raw_3.csv.tmp",
        "Sales_raw_4.csv",
    ]
    lines = [
        (i, choice(file_names), datetime(2025, 1, 1), generate_line())
        for i in range(250)
    ]
    timestamped_names = [
        "sales_raw_19990101_030000.csv",
        "sales_raw_19990102_030000.csv",
        "sales_raw_19990230_030000.csv",
    ]
    return lines + [
        (250 + i, timestamped_names[i % 3], timestamp, f"{i // 6}{text}")
        for i, _, timestamp, text in lines
    ]


def _generate_events(choice):
    minute_offsets = [None, 0, 5, 10, 15.00001, 14, 59.99999, 60, 1440]
    rows = []
    edge_case_ids = ["", "EVT-", "evt-4", "EVT-07", "EVT-999999999999999999"]
    for event_id in edge_case_ids + [f"EVT-{i**2 // 40}" for i in range(30, 120)]:
        offset = choice(minute_offsets)
        rows.append(
            event(
                event_id,
                event_timestamp=(
                    None
                    if offset is None
                    else datetime(2024, 3, 10, 2) + timedelta(minutes=offset)
                ),
                category=choice(LABELS),
                region=choice([None, "", "Volta"]),
                channel=choice([None, "Online"]),
                payment_method=choice(LABELS),
                discount_pct=choice([None, NAN, 0.0, 0.15]),
                gross_revenue=choice([None, NAN, 600.03]),
                net_revenue=choice([None, NAN, -10.5, 499.99, 500.0]),
                gross_profit=choice([None, NAN, 0.07]),
                is_high_value=choice([None, False, True, True]),
                is_discounted=choice([None, False, True]),
            )
        )
    return rows + rows[::5]


def _generate_messages(choice):
    def generate_payload():
        fields = {
            "event_id": choice(["E1", "E2", "7", "", "E3", None, 7]),
            "timestamp": choice(
                [
                    "2024-03-10T02:30:00",
                    "2025-01-08T00:30:48.3",
                    None,
                    None,
                    "2025-01-32T09:00:00",
                ]
            ),
            "category": choice([*LABELS, "true", 5, ["x"]]),
            "quantity": choice([1, 2, 3, 4, None, 1.5, "3"]),
            "net_revenue": choice([1, 2.5, 600.0, 1e3, None, "1.0"]),
            "is_high_value": choice([True, True, False, None, "yes"]),
            "till": {"category": 1},
        }
        text = json.dumps(fields)
        return choice(
            [text] * 20
            + [
                None,
                "",
                " ",
                "[]",
                "null",
                f"[{text}]",
                text[:-1],
                text + "x",
                text + text,
            ]
        )

    return [(i, i % 3, datetime(2025, 1, 8), generate_payload()) for i in range(200)]


def _generate_order_tables(choice):
    dates = [
        None,
        "",
        "2024-02-30 10:15:00",
        "2024-3-1 10:15:00",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
    ]
    statuses = ["Completed"] * 6 + [
        "Returned",
        "Returned",
        "completed",
        "Pending",
        None,
    ]
    emails = [None, " ", "a@example.com", " A@example.com", "b@example.com"]
    phones = [None, "none", "000", "+9 1", "(9)1"]
    line_discounts = [None, INF, 0.0, 0.1, 5.0, 12.5, 100.0]
    return {
        "customers": [
            {"customer_id": customer_id, "first_name": "Made", "last_name": "Up"}
            | {"email": choice(emails), "phone": choice(phones)}
            | {
                "gender": choice([None, "F", " f", "M", ""]),
                "age": choice([None, -1, 17, 18, 29, 120, 121]),
            }
            for customer_id in range(1, 13)
        ],
        "products": [
            (
                product_id,
                "Cap",
                choice(LABELS),
                9.0,
                choice([None, NAN, 0.0, 4.25, 80.0]),
                choice([None, -3, 0, 40]),
            )
            for product_id in range(1, 15)
        ],
        "salespersons": [
            {"salesperson_id": salesperson_id, "full_name": name}
            for salesperson_id, name in enumerate(
                ["Made Up", "Made Up", " made, up", ""], start=1
            )
        ],
        "sales_orders": [
            (
                order_id,
                choice([None, 1, 2, 3, 4, 99]),
                choice([None, 1, 2, 3, 4, 99]),
                choice(dates),
                choice(statuses),
            )
            + (choice(LABELS), choice(LABELS))
            for order_id in range(1, 61)
        ],
        "order_items": [
            (
                item_id,
                choice([None, 99, *range(1, 50)]),
                choice([None, 99, -5, 1, 1, 2, 2, 3, 3, 4, 5]),
            )
            + (
                choice([None, -3, 0, 1, 3]),
                choice([None, NAN, 0.05, 0.1, 19.99]),
                choice(line_discounts),
            )
            for item_id in range(400)
        ],
    }


def generate_edge_case_tables(seed=7):
    """Return edge-case rows for every input table, keyed by table name."""
    choice = random.Random(seed).choice
    sales = [_generate_edge_case_sale(choice, f"T{i}") for i in range(400)]
    duplicate_sales = [
        row | {"transaction_id": f"D{i}"}
        for i, row in enumerate(sales[:30] + sales[:10])
    ]
    return _generate_order_tables(choice) | {
        "raw_transactions": sales + duplicate_sales,
        "transaction_batches": _generate_deliveries(choice),
        "extract_lines": _generate_extract_lines(choice),
        "sale_events": _generate_events(choice),
        "sale_messages": _generate_messages(choice),
        "message_repairs": [
            (i, choice([None, 999, *range(60)]), *rest)
            for i, _, *rest in _generate_messages(choice)
        ],
    }

"""A small set of raw tables in which nearly every row is an edge case.

All people, addresses and malformed files here are synthetic test data.
"""

import json
from datetime import date, datetime
from pathlib import Path

from tests.support import sale, utc, write_data_dir
from tillhouse.schemas import SALE_SCHEMA

CSV_HEADER = ",".join(SALE_SCHEMA.names)
CSV_LINE = "C1,2025-03-03,CUST1,PROD1,2,5.0,10.0,US-EAST,paypal"

INVALID_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-3-3",
    "20250303",
    "2025-03-03 10:00:00",
    " 2025-03-03",
    "2025-03-03\n",
    "0000-01-01",
    "２０２５-03-03",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "us-east",
    'a,"b"',
    "007",
    "a/b=c%20",
    "line\r\nbreak",
    "é😀",
    "�",
]


def write_edge_case_data(data_dir: Path) -> str:
    return write_data_dir(
        data_dir,
        raw_sales=_sales(),
        legacy_sales=_legacy_sales(),
        landing_files=_landing_files(),
        customer_profiles=_profiles(),
        customer_feed=_feed(),
        product_catalog=_products(),
        referrals=_referrals(),
        click_records=_clicks(),
        segment_snapshots=_snapshots(),
        revenue_targets=_targets(),
    )


def _sales():
    nov_partition = {"month": 11, "day": 16}
    yield from (sale(f"NULL-{column}") | {column: None} for column in SALE_SCHEMA.names)
    for column in ("quantity", "unit_price", "total_amount"):
        yield from (
            sale(f"SIGN-{column}{value}", **{column: value}) for value in (0, -1)
        )
    yield dict.fromkeys(SALE_SCHEMA.names) | {"year": 2025, "month": 1, "day": 1}
    yield sale("", customer_id="", product_id=" ")
    for i, text in enumerate(INVALID_DATES):
        yield sale(f"DATE{i}", date=text, customer_id="UNDATED")
    for i, text in enumerate(EDGE_CASE_STRINGS):
        yield sale(
            f"TEXT{i}", region=text, payment_method=text, customer_id=f"T{i // 2}"
        )
    for amount in (49.99, 50, 99.99, 100, 199.99, 200, 499.99, 500):
        yield sale(
            f"EDGE{amount}", unit_price=amount, total_amount=amount, customer_id="CUST2"
        )
    for quantity in range(1, 8):
        sale_date = f"2025-11-{quantity + 23}"
        yield sale(
            f"SIZE{quantity}", quantity=quantity, date=sale_date, **nov_partition
        )
    for amount in (100.01, 99.99, 90, 89.99, 80, 79.99):
        yield sale(
            f"TIER{amount}", unit_price=100, total_amount=amount, customer_id="CUST3"
        )
    yield sale("HALF-CENT", unit_price=1.005, total_amount=1.01, date="2025-07-01")
    yield sale(
        "FREE",
        unit_price=0.001,
        total_amount=0.01,
        date="2025-09-30",
        product_id="PROD2",
    )
    yield sale(
        "HUGE", quantity=10**6, unit_price=999_999.999, total_amount=999_999_998_000.01
    )
    yield sale(
        "FUTURE",
        date="2026-02-01",
        customer_id="CUST4",
        product_id="UNLISTED",
        **nov_partition,
    )
    yield sale("VALUE-500", date="2025-09-19", customer_id="CUST5", total_amount=100)
    yield from [sale("COPIES", customer_id="CUST6", date="2024-12-29")] * 40
    yield sale("MOVES", date="2025-05-05", month=5, day=5)
    yield sale("MOVES", date="2025-05-04", **nov_partition)
    yield sale("MOVES", date="later", month=11, day=30)
    yield sale("STAYS", total_amount=9.0)
    yield sale("STAYS", total_amount=9.5, **nov_partition)
    yield sale("NULL-WINS", region="AP-SOUTH")
    yield sale("NULL-WINS", region=None, **nov_partition)
    yield sale("BAD-FIRST", date="2025-01-01", quantity=0)
    yield sale("BAD-FIRST", date="2025-01-04", product_id="PROD3")


def _legacy_sales():
    timestamps = [datetime(2024, 9, 1), datetime(2024, 9, 1, 23, 59, 59, 999_999), None]
    timestamps.append(datetime(1969, 12, 31, 12))
    for i, timestamp in enumerate(timestamps * 2):
        yield sale(
            "OLD", date=timestamp, till_no=i - 1 or None, year=2024, month=9, day=1
        )
    yield sale("COPIES", date=datetime(2025, 3, 3))


def _landing_files():
    record = {column: sale("J1")[column] for column in SALE_SCHEMA.names}
    mistyped = {
        "transaction_id": "J2",
        "quantity": 2.0,
        "unit_price": "5",
        "total_amount": 7,
    }
    lines = [
        CSV_LINE,
        "",
        " ",
        'C2,2025-02-30,"CUST1",,a few,1e1,-.5," US, ""E"" ",""',
        "C3,2025-03-03,CUST1,PROD1,2.0, 5,NaN,é,\\",
        "C4,2025-03-03",
        f"{CSV_LINE},extra",
        CSV_LINE.replace("paypal", 'pay"pal'),
        CSV_LINE.replace("paypal", '"open'),
        CSV_LINE.replace("paypal", '"closed"early'),
    ]
    partition = "year=2025/month=03/day=03"
    bodies = {
        f"sales/{partition}/mixed.csv": "\n".join([CSV_HEADER, *lines]),
        "sales/year=2025/month=3/day=3/windows.csv": f"{CSV_HEADER},flag\r\n{CSV_LINE},true\r\n\r\n",
        "sales/year=2025/month=11/day=30/few.csv": '"region",transaction_id,Region\nEU,C5,\n',
        f"sales/{partition}/header_only.csv": "never_filled",
        f"sales/{partition}/empty.csv": "",
        f"sales/{partition}/other_format.json": json.dumps(
            [{"quantity": 1.5, "year": "x"}]
        ),
        f"sales/{partition}/upper.CSV": f"{CSV_HEADER}\n{CSV_LINE}",
        f"sales/{partition}/sub/deep.csv": f"{CSV_HEADER}\n{CSV_LINE}",
        f"sales/{partition}/x_$folder$": "",
        "sales/undated.csv": "a,b\n1\n",
        "loose": "né",
        "Sales/year=2025/month=13/day=40/x.csv": "a.b c\n1\n",
        f"markers/{partition}/_$folder$": "",
        f"sales_feed/{partition}/good.json": json.dumps(
            [record, record | mistyped, {}], indent=2
        ),
        "sales_feed/year=2025/month=11/day=20/resent.json": json.dumps(
            [record | {"extra": {"a": 1}}]
        ),
        f"sales_feed/{partition}/none.json": " [ ] ",
        f"sales_feed/{partition}/x.xml": "<sales/>",
        f"customers/{partition}/both.json": json.dumps(
            [
                {
                    "customer_id": "CUST1",
                    "name": 'A "B"\n😀',
                    "email": "",
                    "customer_tier": "x",
                },
                {
                    "customer_id": "CUST1",
                    "signup_date": "2021-02-29",
                    "created_at": None,
                },
            ]
        ),
        f"products/{partition}/typed.json": json.dumps(
            [
                {"price": 5, "in_stock": "true"},
                {"price": "5", "in_stock": False, "Name": "x"},
            ]
        ),
    }
    valid = json.dumps([record])
    malformed = [
        "",
        valid[:-1],
        valid + "x",
        valid * 2,
        f"{valid},{valid}",
        json.dumps(record),
        "null",
    ]
    malformed += [json.dumps([record, item]) for item in (None, 5, "", [record])] + [
        "[{'a': 1}]"
    ]
    bodies |= {
        f"sales_feed/{partition}/broken{i}.json": text
        for i, text in enumerate(malformed)
    }
    for i, (key, body) in enumerate(bodies.items()):
        ingestion_time = utc(f"2025-11-{17 + i % 3} 03:00:00")
        yield {"object_key": key, "ingestion_time": ingestion_time, "body": body}


def _profiles():
    for i, text in enumerate(EDGE_CASE_STRINGS, start=1):
        attributes = {"name": text, "country": text, "customer_tier": text}
        signup_date = INVALID_DATES[i - 1] if i % 2 else "2021-01-01"
        yield {"customer_id": f"CUST{i}", "signup_date": signup_date, **attributes}


def _feed():
    created_at = "2025-06-01T10:00:00.000000"
    yield from [{}, {}, {"name": "No id", "created_at": created_at}]
    yield from (
        {"customer_id": "CUST1", "name": text, "created_at": created_at}
        for text in EDGE_CASE_STRINGS
    )
    yield from (
        {"customer_id": "NEW", "email": "", "created_at": text}
        for text in INVALID_DATES
    )
    yield from [{"customer_id": "CUST4"}, {"customer_id": "cust1", "created_at": ""}]


def _products():
    yield {"product_id": "PROD1", "name": "Pan", "category": "Kitchen", "price": 10.0}
    yield {"product_id": "PROD2"}
    yield {"product_id": "PROD3", "category": "kitchen"}


def _referrals():
    edges = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 4), (4, 5), (5, 3)]
    edges += [(6, 6), (6, 7), (1, 99), (9, 8)]
    for i, (referrer, referred) in enumerate(edges):
        referral_date = f"2025-02-{31 - i}"
        customer_ids = {
            "referrer_id": f"CUST{referrer}",
            "referred_id": f"CUST{referred}",
        }
        yield {**customer_ids, "referral_date": referral_date}
    yield from [{}, {"referrer_id": "CUST1"}, {"referred_id": "CUST1"}]


def _clicks():
    def click(**overrides):
        event = {"event_id": "E1", "user_id": "CUST1", "page": "checkout"}
        return json.dumps(event | {"event_time": "2025-11-24T23:59:59Z"} | overrides)

    payloads = [
        None,
        "",
        "{}",
        "null",
        "5",
        '""',
        "[]",
        "checkout",
        f"[{click()}]",
        click()[:-1],
    ]
    payloads += [
        f" {click()}\n",
        f"{click()} x",
        f"{click()},{click()}",
        click().replace('"', "'"),
    ]
    payloads += [click(page=page) for page in ("Checkout", "checkout ", None, "home")]
    payloads += [click(user_id=None), click(user_id=""), click(event_id=None)]
    payloads += [click(page="cart", user_id="CUST2", context={"page": "checkout"})]
    payloads += [click(event_id="E2").replace("checkout", "\\u0063heckout")]
    for text in (
        "2025-11-24T24:00:00Z",
        "2025-11-31T10:00:00Z",
        "2025-11-24 10:00:00",
        "",
        None,
    ):
        payloads.append(click(event_time=text))
    arrivals = [(payload, "2025-11-24 23:59:59.999") for payload in payloads]
    arrivals += [
        (click(event_id="E3"), "2025-11-25 01:00:00"),
        (click(event_id="E4"), "2025-11-25 01:00:00.001"),
        (click(event_id="E4"), "2025-11-25 01:00:10"),
        (click(event_time="2025-11-27T00:00:00Z"), "2025-11-26 23:00:00"),
        (click(event_time="2025-11-02T00:00:00Z"), "2025-11-26 23:00:00"),
        (click(event_time="2025-11-03T00:00:00Z", page="home"), "2025-11-03 00:00:00"),
    ]
    for sequence_no, (payload, arrival_time) in enumerate(arrivals):
        yield {
            "sequence_no": sequence_no,
            "arrival_time": utc(arrival_time),
            "payload": payload,
        }


def _snapshots():
    labels = ["High-Value Frequent", "At-Risk", "New/Low-Spend", "Moderate", "at-risk "]
    for quarter_idx, day in enumerate(
        [date(2025, 3, 31), date(2025, 6, 30), date(2025, 9, 30)]
    ):
        for i in range(quarter_idx + 1, quarter_idx + 8):
            label = labels[(i + quarter_idx * (i % 2)) % len(labels)]
            yield {
                "customer_id": f"CUST{i}",
                "snapshot_date": day,
                "segment_label": label,
            }


def _targets():
    targets = [("2025-03", 0.1), ("2025-03", 0.2), ("2025-03", None), ("2025-04", None)]
    targets += [
        ("2025-11", 0.0),
        ("2026-01", 5.0),
        ("2025-13", 1.0),
        ("2025-3", 1.0),
        (None, 1.0),
    ]
    return (
        {"target_month": month, "target_amount": amount} for month, amount in targets
    )

"""Synthetic edge-case dataset with deliberately malformed dates, URLs and escapes.

Values have low cardinality, so ties and duplicates are common. Any field may be null, and
timestamps fall on and just either side of the boundaries that the jobs use.
"""

from datetime import datetime, timezone
from itertools import cycle
from pathlib import Path
from random import Random

from footfall.operators.flatten import CURATED_PARAMS, NESTED_FIELDS, TIMESTAMP_COLUMNS
from footfall.reports.site_graph import HOME_PAGE
from footfall.sources.dataset import SCHEMAS
from tests.builders import timestamp_at, param, write_parquet_file

# The last two values sort in opposite orders in UTF-8 and UTF-16.
STRING_VALUES = [None, "", "a", "a", "A", " a", "b", "é", "é", "～", "\U0001f600"]
VISITOR_IDS = [None, "", "x" * 65, *["hot"] * 25, *[f"v{n}" for n in range(50)]]
EVENT_NAMES = [
    *["page_view"] * 8,
    *["view_item", "add_to_cart", "begin_checkout", "purchase"] * 2,
    *[None, "Page_View", "page_view ", "scroll", "view_search_results"],
]
PAGE_URLS = [HOME_PAGE, "", "nonsense\n", *[f"{HOME_PAGE}p/{n}" for n in range(12)]]
URL_SUFFIXES = [
    *[""] * 12,
    "#top?utm_source=fragment",
    "?utm_source=a&utm_medium=b&utm_source=second",
    "?utm_source&utm_source=&xutm_medium=no",
    "?q=?&utm_campaign=a+b%26c=d%2541#end",
    "?utm_campaign=%C3%A9&utm_medium=%c3%a9",
    "?utm_campaign=50%+off&utm_medium=%+1",
    "?utm_campaign=a+%E9&utm_medium=%EF%BF%BD+ok",
    "?utm_campaign=%ED%A0%80&utm_medium=line\nbreak",
    "?UTM_SOURCE=a&utm_other=b",
]
REFERRERS = [
    *[
        None,
        "",
        "no-scheme.example",
        "://",
        "https://www.",
        "app://É.Example?next=http://b",
    ],
    *["http://WWW.Own.Example:80/x", "https://www.www.own.example#a"],
]
AMOUNTS = [
    *[None] * 30,
    0.0,
    0.1,
    0.2,
    -0.3,
    1.005,
    10.0,
    -10.0,
    1e-7,
    -1e-7,
    19.999999,
]
SECOND_OFFSETS = [
    0,
    0,
    0.000001,
    1,
    59.999999,
    60,
    1800,
    1800.000001,
    3599,
    3600,
    3601,
    5400,
    86399,
]
DAY_OFFSETS = [0, 0, 1, 2, 2, 3, 7, 14, 28, 30, 31, 45, 58, 60]


def _generate_event(rng: Random) -> dict:
    choice = rng.choice
    day = choice(DAY_OFFSETS)
    return {
        "event_date": choice([None, *[timestamp_at(day=day).date()] * 15]),
        "event_timestamp": choice(
            [
                None,
                timestamp_at(-0.5, -20_094),
                *[timestamp_at(choice(SECOND_OFFSETS), day)] * 25,
            ]
        ),
        "event_name": choice(EVENT_NAMES),
        "event_value_in_usd": choice(AMOUNTS[25:]),
        "is_active_user": choice([None, False, True]),
        "user_id": choice([*[None] * 300, "", *[f"v{n}" for n in range(20)]]),
        "user_pseudo_id": choice([*VISITOR_IDS, *[f"rare{rng.randrange(60)}"] * 6]),
        "user_first_touch_timestamp": choice([None, timestamp_at(-1.5, -20_094)]),
        "page_title": choice([*STRING_VALUES, "t" * 512, "t" * 513]),
        "page_location": choice(
            [None, *[choice(PAGE_URLS) + choice(URL_SUFFIXES)] * 9]
        ),
        "page_referrer": choice(
            [*REFERRERS * 3, choice(PAGE_URLS) + choice(URL_SUFFIXES)]
        ),
        "session_id": choice([None, -1, 0, 1, 1, 1, 2**40, day]),
        "engagement_time_msec": choice([None, 0, 5, 1005, -15, 2**31]),
        "ga_session_number": choice([None, 1, 2, 8]),
        "hostname": choice([None, "", "www.OWN.example"]),
        "traffic_source": choice([None, "(direct)", "(Direct)", "a", "b"]),
        "traffic_medium": choice([None, "", "(not set)", "win", "b", "é"]),
        "traffic_campaign": choice([None, "é", "c" * 257]),
        "purchase_revenue_usd": choice(AMOUNTS),
        "transaction_id": choice(
            [None, "", "(not set)", *[f"t{n}" for n in range(20)]]
        ),
        "total_item_quantity": choice([None, 1]),
        **{
            name: choice(STRING_VALUES)
            for name in NESTED_FIELDS
            if name.startswith(("device_", "geo_"))
        },
        "platform": choice(STRING_VALUES),
    }


def _to_raw_event(event: dict, rng: Random) -> dict:
    choice, raw = rng.choice, dict(event)
    malformed_dates = [
        "",
        "20250229",
        "2025-01-06",
        "2025016",
        "202501066",
        "20250106\n",
        "00000101",
    ]
    raw["event_date"] = (
        f"{event['event_date']:%Y%m%d}"
        if event["event_date"]
        else choice([None, *malformed_dates])
    )
    for name in TIMESTAMP_COLUMNS:
        raw[name] = event[name] and round(event[name].timestamp() * 1_000_000)

    structs = {}
    for column, path in NESTED_FIELDS.items():
        *parents, leaf = path.split(".")
        struct = structs
        for parent in parents:
            struct = struct.setdefault(parent, {})
        struct[leaf] = event.get(column)
    raw.update(
        {name: choice([None, {}, *[struct] * 20]) for name, struct in structs.items()}
    )

    event_params = [
        {"key": key, "value": {value_field: event[key]}}
        for key, value_field in CURATED_PARAMS.items()
    ]
    edge_case_params = [
        *[
            None,
            param(None),
            param(None),
            param("Session_Id", number=9),
            param("session_id", "7"),
        ],
        *[{"key": "page_title"}, param("ga_session_id", number=3)],
        param("session_engaged", "1", 1),
        *[param("search_term", term) for term in (" Red  É ", "red é", "  ", "a\tb ")],
    ]
    event_params += rng.sample(edge_case_params, rng.randrange(5))
    rng.shuffle(event_params)
    raw["event_params"] = choice([None, [], *[event_params] * 20])
    return raw


def _generate_file_notice(index: int, rng: Random) -> dict:
    choice = rng.choice
    key = choice(
        [
            None,
            "a.parquet",
            "deep/b c.parquet",
            "a.PARQUET",
            f"lost/{index % 7}.parquet",
        ]
    )
    bucket = choice([None, {"name": "Raw-Exports"}, *[{"name": "raw-exports"}] * 4])
    detail = {"bucket": bucket, "object": {"key": key, "size": choice([None, 0, 9])}}
    return {
        "notice_id": f"n{index}",
        "notice_time": timestamp_at(index),
        "notice_source": choice(["other", *["object.store"] * 4]),
        "detail_type": choice(["Object Deleted", *["Object Created"] * 4]),
        "detail": choice([None, *[detail] * 8]),
    }


def _generate_corrections(events: list[dict], rng: Random) -> list[dict]:
    """Generate corrections mixing existing and new events, delivering known and new paths twice."""
    new_events = [
        {**_generate_event(rng), "event_date": timestamp_at(day=day).date()}
        for day in (21, 77, 84) * 5
    ]
    paths = ["a.parquet", "_again/d e.parquet", "d.parquet.bak"]
    return [
        {
            **_to_raw_event(event, rng),
            "file_path": rng.choice(paths),
            "arrived_at": datetime(2025, 3, rng.randint(1, 2), tzinfo=timezone.utc),
        }
        for event in new_events + rng.sample(events, len(events) // 10)
    ]


def _generate_consent_change(change_id: int, rng: Random) -> dict:
    return {
        "change_id": change_id,
        "changed_at": timestamp_at(rng.randrange(3)),
        "user_pseudo_id": rng.choice(VISITOR_IDS),
        "analytics_storage": rng.choice([None, "", "no", "Yes", "Yes", "No", "No"]),
    }


def _add_duplicates(rows: list[dict], rng: Random) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def generate_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    rng = Random(seed)
    events = [_generate_event(rng) for _ in range(size)]
    # Add two bursts that cross an hour boundary: one just under a minute long, one exactly a minute.
    for visitor, last_second in (("robot", 59.999999), ("human", 60)):
        page_view = {"user_pseudo_id": visitor, "event_name": "page_view"}
        for second in [0, 0, *range(2, 29), last_second]:
            events.append(
                {
                    **_generate_event(rng),
                    **page_view,
                    "event_timestamp": timestamp_at(3590 + second),
                }
            )
    late_events = [_generate_event(rng) for _ in range(size // 10)] + rng.sample(
        events, size // 20
    )
    paths = [
        "a.parquet",
        "deep/b c.parquet",
        "_x/.c.parquet",
        "a.PARQUET",
        "a.parquet/b.tmp",
    ]
    arrivals = [
        {
            **_to_raw_event(event, rng),
            "file_path": rng.choice(paths),
            "arrived_at": datetime(2025, 2, rng.randint(1, 2), 23, tzinfo=timezone.utc),
        }
        for event in late_events
    ]
    consents = [
        None,
        {},
        *[{"analytics_storage": status} for status in ("Yes", "Yes", "No", "no")],
    ]
    for arrival, consent in zip(arrivals, cycle(consents)):
        arrival["privacy_info"] = consent
    return {
        "curated_events": _add_duplicates(events, rng),
        "raw_events": _add_duplicates(
            [_to_raw_event(_generate_event(rng), rng) for _ in range(size)], rng
        ),
        "raw_arrivals": _add_duplicates(arrivals, rng),
        "file_notices": _add_duplicates(
            [_generate_file_notice(n, rng) for n in range(40)], rng
        ),
        "raw_corrections": _add_duplicates(_generate_corrections(events, rng), rng),
        "consent_changes": _add_duplicates(
            [_generate_consent_change(n, rng) for n in range(90)], rng
        ),
    }


def write_dataset(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet; omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        write_parquet_file(
            folder / f"{table}.parquet", rows_by_table.get(table, []), schema
        )
    return str(folder)

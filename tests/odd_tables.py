"""Generate small input tables with a high proportion of edge-case rows.

All data is synthetic, including the email addresses and malformed payloads.
Values are sampled from short lists to produce duplicate keys and tied timestamps. The dates span
a month boundary and the start of daylight saving time in the test session's time zone.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from typing import Any

from tests.helpers import FACILITIES, GRID_REGIONS, Row, at, sign_webhook

DAYS = [
    date(2025, 2, 27),
    date(2025, 2, 28),
    *(date(2025, 3, day) for day in range(6, 15)),
]
HOURS = (0, 1, 2, 3, 9, 23)

_ABSENT = object()
_EDGE_CASE_NUMBERS = (
    None,
    "",
    "n/a",
    "NaN",
    "12,5",
    "12d",
    "1e999",
    "\t7",
    " 80 ",
    "1.2e4",
    "+.5",
    "-3",
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2025-02-30T01",
    "2025-03-09",
    "2025-03-09 02",
    "2025-03-09T24",
)
_EDGE_CASE_FACILITY_IDS = (None, "", "a-1", " A-1", "GONE")
_EDGE_CASE_PAYLOADS = (
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "<html>",
    '{"a": [1',
    "{'a': 1}",
)
_STRINGIFIED_JSON = (
    '{"email": "x", "ticket_id": 1, "data": {}, "updated_at": "2020-01-01T00"}'
)
_SOURCES = (
    "Procore",
    "fuel/tanks",
    "météo feed",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
)


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices: Any) -> Any:
        return self.random.choice(choices)

    def mostly(self, typical_value: Any, *edge_cases: Any, share: float = 0.88) -> Any:
        return typical_value if self.random.random() < share else self.pick(*edge_cases)

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(10 * count), count)

    def clock(self) -> datetime:
        return datetime.fromisoformat(f"{self.pick(*DAYS)}T{self.pick(*HOURS):02}")

    def instant(self) -> datetime:
        day = self.pick(*DAYS[1::2])
        hour = self.pick(0, 6, 7, 23)
        offset = timedelta(
            minutes=self.pick(0, 15, 30, 59), microseconds=self.pick(0, 0, 1)
        )
        return at(f"{day}T{hour:02}") + offset

    def instant_text(self, timestamp: datetime) -> Any:
        tz = timezone(timedelta(minutes=self.pick(0, -300, 330)))
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        text = self.pick(
            timestamp.astimezone(tz).isoformat(), f" {naive_iso} ", f"{naive_iso[:16]}Z"
        )
        return self.mostly(
            text, _ABSENT, 5, "2025-01-02T03-05:00", *_EDGE_CASE_TIMESTAMPS
        )

    def document(self, **fields: Any) -> dict[str, Any]:
        return {name: value for name, value in fields.items() if value is not _ABSENT}

    def field(self, *choices: Any) -> Any:
        return self.mostly(self.pick(*choices), _ABSENT, None, "")

    def nested(self, key: str, *choices: str) -> Any:
        return self.mostly(
            self.document(**{key: self.field(*choices)}),
            _ABSENT,
            None,
            "",
            _STRINGIFIED_JSON,
            [1],
        )

    def body(self, payload: Any) -> str | None:
        return self.mostly(
            json.dumps(payload, ensure_ascii=self.pick(True, False)),
            *_EDGE_CASE_PAYLOADS,
        )

    def period(self) -> str | None:
        text = self.clock().isoformat(timespec="hours")
        return self.mostly(
            text,
            f"{text}:30",
            f" {text}:00:00.5 ",
            f"{text}:00:00Z",
            *_EDGE_CASE_TIMESTAMPS,
        )

    def demand(self) -> Any:
        value = self.mostly(
            self.random.randrange(14_900, 15_100), 0, 5000, 15_000, 100_001
        )
        return self.mostly(str(value), *_EDGE_CASE_NUMBERS)

    def reading(self, reading_id: int) -> Row:
        region = self.pick(
            *GRID_REGIONS[:3], {"eia_region": None, "facility_id": "A-2"}
        )
        ingestion_date = self.pick(*DAYS[::2], date(2025, 3, 19), date(2025, 3, 21))
        ingested_at = (
            f"{ingestion_date}T{self.pick('02:30:00', '22:45:00', '23:45:00.000001')}"
        )
        value = self.demand()
        return region | {
            "reading_id": reading_id,
            "eia_period": self.period(),
            "eia_value": value,
            "eia_type": self.pick("D", None),
            "facility_id": self.mostly(
                region["facility_id"], *_EDGE_CASE_FACILITY_IDS, share=0.95
            ),
            "_ingestion_timestamp": self.mostly(ingested_at, *_EDGE_CASE_TIMESTAMPS),
            "_batch_id": self.mostly(
                f"eia_{region['eia_region']}_{ingestion_date:%Y%m%d}_000000", "manual"
            ),
            "_is_valid": self.mostly(value is not None, False, None),
        }

    def response(self, response_id: int) -> Row:
        region = self.pick("R1", "R3", "R4", "R9")
        records = [
            self.mostly(
                self.document(
                    period=self.period(),
                    respondent=self.mostly(region, _ABSENT, "r1"),
                    type=self.mostly("D", "d", None),
                    value=self.mostly(
                        self.demand(), _ABSENT, 17, 17.5, True, share=0.7
                    ),
                    **{"value-units": self.field("MW·h")},
                ),
                *(None, 5, _STRINGIFIED_JSON, []),
                share=0.97,
            )
            for _ in range(self.random.randrange(25))
        ]
        data = self.mostly(records, None, {"period": "2025-03-09T02"})
        return {
            "response_id": response_id,
            "eia_region": region,
            "fetched_at": at(f"{self.pick(*DAYS[-3:])}T{self.pick('02:30', '23:00')}"),
            "body": self.body({"response": {"data": data}}),
        }

    def report(self, line_id: int) -> Row:
        reported_at = self.clock() + timedelta(
            seconds=self.mostly(0, 1, 1800, share=0.7)
        )
        utilization = self.pick("80", "80.5", "95", "101", "42.25")
        return {
            "line_id": line_id,
            "export_date": self.mostly(reported_at.date(), *DAYS[-3:], share=0.7),
            "facility_id": self.mostly(
                self.pick("A-1", "A-1", "A-2", "B-1"), *_EDGE_CASE_FACILITY_IDS
            ),
            "report_timestamp": self.mostly(
                reported_at.isoformat(),
                reported_at.isoformat()[:13],
                *_EDGE_CASE_TIMESTAMPS,
            ),
            "total_rack_units": self.mostly(self.pick(100, 200), None, 0),
            "occupied_rack_units": self.mostly(self.pick(50, 150), None),
            "server_utilization_pct": self.mostly(utilization, *_EDGE_CASE_NUMBERS),
            "rack_type": self.mostly(self.pick("blade", "gpu"), None, ""),
            "cooling_temp_celsius": self.mostly(
                self.pick(20.5, 25, 26, 28), None, math.nan, math.inf
            ),
            "cooling_efficiency_pue": self.mostly(
                self.pick("1.25", "1.5", "1.75"), None, "n/a"
            ),
            "active_servers": self.mostly(self.pick(99, 999), None, 0, share=0.97),
            "failed_servers": self.pick(0, 1),
            "maintenance_servers": self.mostly(0, None, 7),
            "network_throughput_gbps": self.mostly(
                self.pick("10", "55.5"), *_EDGE_CASE_NUMBERS
            ),
            "report_source": self.mostly("export", "", ' by "hand",\r\nC:\\ '),
        }

    def billing_line(self) -> Row:
        name = self.pick(
            "Acme", " ACME ", 'Quo"te, Inc', "Søl\nA\\S", "通信", "Zed", "Yak", "Xi"
        )
        return {
            "facility_id": self.mostly(
                self.pick("A-1", "A-2", "B-1", "C-1"), *_EDGE_CASE_FACILITY_IDS
            ),
            "billing_date": self.pick(*DAYS),
            "customer_id": self.mostly(f"id-{self.random.randrange(3000)}", None, ""),
            "customer_name": self.mostly(name, None, "", "  "),
            "contract_type": self.pick("cloud", "wholesale", None),
            "rack_count": self.mostly(self.pick(1, 2), None),
            "power_allocation_kw": self.mostly(
                self.pick(1.5, 20.0), None, 0.0, -1.0, math.nan
            ),
            "monthly_rate_usd": self.mostly(900.0, None, math.inf),
            "daily_revenue_usd": self.mostly(
                self.pick(30.0, 12.25), None, -30.0, 2e5, math.nan
            ),
            "contract_start_date": self.pick(None, date(2024, 1, 1), date(2025, 6, 1)),
            "contract_end_date": self.pick(None, date(2025, 4, 1), date(2026, 1, 31)),
            "invoice_status": self.mostly(
                self.pick("paid", "pending", "overdue"), None, " PAID"
            ),
        }

    def ticket_id(self) -> Any:
        number = self.random.randrange(1, 25)
        return self.mostly(
            self.pick(number, str(number)), _ABSENT, None, 0, "0", "", False
        )

    def delivery(self, delivery_id: int) -> Row:
        ticket = self.document(
            ticket_id=self.ticket_id(),
            ticket_subject=self.field('Fan "7" hums\n', "Kühlung", 12),
            ticket_status=self.field("open", " Pending ", "RESOLVED", "closed"),
            ticket_priority=self.field("low", " Urgent"),
            requester=self.nested(
                "email", "ana@one.example", " ANA@one.example", "bo@two.example"
            ),
            agent=self.nested("email", "cy@desk.example"),
            group=self.nested("name", "Cooling", "Énergie"),
            ticket_created_at=self.instant_text(self.instant()),
            ticket_updated_at=self.instant_text(self.instant()),
        )
        envelope = {
            "freshdesk_webhook": self.mostly(ticket, None, _STRINGIFIED_JSON),
            "ticket_id": 99,
        }
        text = self.body(self.pick(ticket, envelope))
        body = self.mostly(
            None if text is None else text.encode(), b'{"a": "\xff"}', share=0.98
        )
        return {
            "delivery_id": delivery_id,
            "received_at": self.instant(),
            "body": body,
            "signature": self.mostly(
                sign_webhook(body),
                None,
                "",
                sign_webhook(body).upper(),
                f"{sign_webhook(body)} ",
            ),
        }

    def poll(self, response_id: int) -> Row:
        fetched_at = self.instant()
        records = [
            self.mostly(
                self.document(
                    id=self.field(1, "1", 2, 3),
                    project_id=self.field(70, "71"),
                    subject=self.field("Move the ½ inch drain"),
                    status=self.field("draft", " Open", "closed"),
                    created_by=self.nested("email", "di@site.example"),
                    updated_at=self.instant_text(
                        fetched_at - timedelta(minutes=self.pick(-5, 0, 60))
                    ),
                ),
                *(None, "", _STRINGIFIED_JSON, []),
            )
            for _ in range(self.random.randrange(6))
        ]
        return {
            "response_id": response_id,
            "project_id": self.pick("70", "71", "unlisted"),
            "fetched_at": fetched_at,
            "body": self.body(records),
        }

    def event(self) -> dict[str, Any]:
        return self.document(
            source=self.mostly(
                self.pick("procore", "freshdesk"), _ABSENT, None, "", 5, *_SOURCES
            ),
            event_type=self.field("changed"),
            ticket_id=self.ticket_id(),
            project_id=self.field("70", 71),
            rfi_id=self.field("1", "2", 4),
            status=self.field("open", "Open ", "CLOSED", "draft"),
            updated_at=self.instant_text(self.instant()),
            **{
                "De.tail": self.pick(
                    _ABSENT, 1.5, True, {"level": [1]}, ["a"], '{"a": 1}'
                )
            },
        )

    def push(self, push_id: int) -> Row:
        envelopes = [
            self.mostly(
                self.document(
                    id=self.field(*range(20), "1", "A", "a"),
                    subject="of the envelope",
                    data=self.mostly(
                        self.event(), _ABSENT, None, '{"source": "x"}', [], {}
                    ),
                ),
                *(None, 3, _STRINGIFIED_JSON, []),
            )
            for _ in range(self.random.randrange(1, 5))
        ]
        body = self.body(self.pick(envelopes, envelopes, envelopes[0]))
        return {"push_id": push_id, "received_at": self.instant(), "body": body}

    def message(self, message_number: int) -> Row:
        body = self.body(self.event())
        return {
            "message_id": f"m{message_number}",
            "enqueued_at": self.instant(),
            "body": body,
        }

    def sensor_message(self, offset: int) -> Row:
        measured_at = self.instant()
        reading = self.document(
            sensor_id=self.field("s1", "s2", 3),
            facility_id=self.mostly(self.pick("A-1", "B-1"), *_EDGE_CASE_FACILITY_IDS),
            measured_at=self.instant_text(measured_at),
            power_kw=self.mostly(
                self.pick(0, 7.5, 40, "12.25"), _ABSENT, *_EDGE_CASE_NUMBERS
            ),
        )
        return {
            "message_offset": offset,
            "received_at": measured_at,
            "value": self.body(reading),
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    reports = [generator.report(line_id) for line_id in generator.ids(700)]
    billing_records = [generator.billing_line() for _ in range(250)]
    messages = [
        generator.message(message_number) for message_number in generator.ids(200)
    ]
    duplicate_reports = [
        row | {"line_id": -1 - row["line_id"], "export_date": DAYS[-1]}
        for row in reports[:30]
    ]
    return {
        "facilities": FACILITIES,
        "grid_regions": GRID_REGIONS,
        "energy_readings": [
            generator.reading(reading_id) for reading_id in generator.ids(900)
        ],
        "energy_responses": [
            generator.response(response_id) for response_id in generator.ids(60)
        ],
        "capacity_reports": reports + duplicate_reports,
        "billing_records": billing_records + billing_records[:20] + billing_records[:5],
        "webhook_deliveries": [
            generator.delivery(delivery_id) for delivery_id in generator.ids(300)
        ],
        "rfi_projects": [
            {"project_id": project, "company_id": "4"} for project in ("70", "71")
        ],
        "rfi_responses": [
            generator.poll(response_id) for response_id in generator.ids(90)
        ],
        "envelope_pushes": [generator.push(push_id) for push_id in generator.ids(80)],
        "queue_messages": messages + messages[:25],
        "rfi_project_additions": [{"project_id": "71", "company_id": "5"}],
        "sensor_messages": [
            generator.sensor_message(offset) for offset in generator.ids(600)
        ],
    }

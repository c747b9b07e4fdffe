"""Synthetic CRM tables and extracts that cover the edge cases their schemas allow.

Values are drawn from small pools, so ties, nulls and boundary values are frequent. A third of all foreign keys
reference one hot key, IDs differ only in case, hierarchies contain a deep chain and cycles, and many extract files
are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from dealhouse.functions.numbers import MONEY
from dealhouse.models import rules
from dealhouse.sources.objects import (
    BOOLEAN,
    DATE,
    INT,
    OBJECTS,
    TIMESTAMP,
    CrmObject,
    field_name,
)
from tests.support import build_extract_body, write_data_dir

ROWS = {
    "users": 40,
    "accounts": 60,
    "contacts": 300,
    "leads": 200,
    "campaigns": 90,
    "campaign_members": 4500,
    "products": 8,
    "pricebook_entries": 14,
    "opportunities": 4500,
    "opportunity_line_items": 4500,
    "tasks": 4500,
}
RECORD_COUNTS = {"accounts": 7000, "opportunities": 7000, "products": 0}

FOREIGN_KEYS = {
    "owner_id": "users",
    "manager_id": "users",
    "account_id": "accounts",
    "contact_id": "contacts",
    "who_id": "contacts",
    "lead_id": "leads",
    "campaign_id": "campaigns",
    "parent_id": "campaigns",
    "product2_id": "products",
    "opportunity_id": "opportunities",
    "converted_opportunity_id": "opportunities",
}
TEXTS = [
    "",
    " ",
    "null",
    "NULL",
    "007",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "{}",
    "[x]",
]
TEXTS += [" padded ", "café", "café", "日本", "\U0001f600", "Ａ"]
PICK_LISTS = {
    "stage_name": [*rules.STAGES, "Negotiation", "closed won"],
    "type": [*rules.TASK_TYPES, "Customer", "Customer", "Customer", "Webinar", "call"],
    "status": [*rules.TASK_STATUSES, *rules.MEMBER_STATUSES, "Completed", "Completed "],
    "postal_code": [
        "00420",
        "123456789",
        "1234567890",
        "12 345",
        "-1",
        "12\n",
        "١٢",
        "",
    ],
}
AMOUNTS = [
    "0.00",
    "0.01",
    "-0.03",
    "2.01",
    "-250.50",
    "5000.00",
    "9999.99",
    "10000.00",
    "25000.00",
    "100000.00",
]
AMOUNTS += ["999999999999.99"]
DATES = [
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 11, 30),
]
DATES += [
    date(2024, 12, 1),
    date(2025, 1, 5),
    date(2025, 4, 1),
    date(2026, 12, 31),
    date(2027, 1, 1),
]
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 1, 31, 23, 59, 59),
]
TIMESTAMPS += [
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 5, 23, 59, 59),
]
DELIVERY_TIMES = [
    datetime(2024, 6, 1),
    datetime(2025, 1, 2, 2),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
]
DELIVERY_TIMES += [datetime(2025, 5, 5, 2), datetime(2025, 8, 1)]

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>busy</html>",
    '{"records": [{"Id": "cut',
    '{"records": "later"}',
]
MALFORMED_BODIES += [
    '{"records": [1]}',
    '{"records": [null]}',
    '{"records": {}}',
    '{"records": []} {}',
]
EMPTY_BODIES = ["{}", '{"records": null}', '{"records": []}']
BAD_VALUES = {
    INT: ["1.5", "2147483648", " 1", "ten", True],
    MONEY: ["12,500.00", "1e3", "12345678901234", [1]],
    BOOLEAN: ["maybe", "TRUE", 1],
    DATE: ["2025-02-30", "2025-2-3", "2025-02-03\n", "2025-02-03T00:00:00"],
    TIMESTAMP: [
        "2025-02-03 10:00:00",
        "2025-02-03T25:00:00",
        "2025-02-03",
        "2025-02-03T10:00:00Z",
    ],
}


def write_edge_case_data(output_dir: Path, seed: int = 7) -> str:
    generator = _DataGenerator(random.Random(seed))
    tables = {crm_object.name: generator.table(crm_object) for crm_object in OBJECTS}
    extracts = [
        extract
        for crm_object in OBJECTS
        for extract in generator.deliveries(crm_object)
    ]
    extracts += [
        ("Accounts", DELIVERY_TIMES[0], build_extract_body({"Id": "x"})),
        ("cases", DELIVERY_TIMES[0], "broken"),
    ]
    generator.random.shuffle(extracts)
    return write_data_dir(
        output_dir,
        tables,
        [(file_id, *extract) for file_id, extract in enumerate(extracts)],
    )


def _id(object_name: str, index: int) -> str:
    """Build a record ID. Each even index and the one after it produce IDs that differ only in case."""
    return f"{object_name}{index // 2}{'xX'[index % 2]}"


class _DataGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.random = rng

    def table(self, crm_object: CrmObject) -> list[dict]:
        rows = [self._row(crm_object, index) for index in range(ROWS[crm_object.name])]
        for row in rows:
            row["loaded_at"] = self._moment() + timedelta(
                microseconds=self.random.choice([0, 0, 999_999])
            )
        for parent_column in {"manager_id", "parent_id"} & crm_object.columns.keys():
            parent_indices = {
                0: 0,
                1: 2,
                2: 3,
                3: 1,
                4: 10**6,
                **{index: index - 1 for index in range(5, 24)},
            }
            for index, parent_index in parent_indices.items():
                rows[index][parent_column] = _id(crm_object.name, parent_index)
        return rows

    def deliveries(self, crm_object: CrmObject) -> list[tuple]:
        records = [
            self._record(crm_object)
            for _ in range(RECORD_COUNTS.get(crm_object.name, 400))
        ]
        valid_bodies = [
            build_extract_body(*records[start : start + 50])
            for start in range(0, len(records), 50)
        ]
        invalid_overrides = [
            {"Id": ""},
            {"Id": {"nested": 1}},
            {"LeadId": "both", "ContactId": "both"},
        ]
        for field, data_type in crm_object.fields.items():
            invalid_overrides += [
                {field: value} for value in BAD_VALUES.get(data_type, [["nested"]])
            ]
        invalid_bodies = [
            build_extract_body(
                self._record(crm_object), self._record(crm_object) | override
            )
            for override in invalid_overrides
        ]
        valid_bodies += [*valid_bodies[:2], *EMPTY_BODIES]
        return [
            *(
                (crm_object.name, self.random.choice(DELIVERY_TIMES), body)
                for body in valid_bodies
            ),
            *(
                (crm_object.name, self.random.choice(DELIVERY_TIMES[2:]), body)
                for body in [*invalid_bodies, *MALFORMED_BODIES]
            ),
        ]

    def _row(self, crm_object: CrmObject, index: int) -> dict:
        values = {
            column: self._value(column, data_type)
            for column, data_type in crm_object.columns.items()
        }
        return values | {"id": _id(crm_object.name, index)}

    def _record(self, crm_object: CrmObject) -> dict:
        row = self._row(crm_object, self._number(crm_object.name))
        if crm_object.exactly_one_of:
            non_null_column = self.random.choice(crm_object.exactly_one_of)
            row |= dict.fromkeys(crm_object.exactly_one_of) | {
                non_null_column: _id(FOREIGN_KEYS[non_null_column], 1)
            }
        record = {
            field_name(column): self._spelled(value) for column, value in row.items()
        }
        extra_fields = self.random.choice(
            [
                {},
                {},
                {"Tier__c": self.random.choice(TEXTS)},
                {"name": {"deep": [1, None]}},
            ]
        )
        return {
            field: value
            for field, value in record.items()
            if value is not None or self._chance(0.5)
        } | extra_fields

    def _spelled(self, value: object) -> object:
        if value is None:
            return self.random.choice([None, None, "", "null"])
        if isinstance(value, date):
            return value.isoformat()
        json_value = float(value) if isinstance(value, Decimal) else value
        return (
            json.dumps(json_value)
            if not isinstance(value, str) and self._chance(0.2)
            else json_value
        )

    def _value(self, column: str, data_type: str) -> object:
        choose = self.random.choice
        if self._chance(0.12):
            return None
        if column == "what_id" or column in FOREIGN_KEYS:
            referenced_object = FOREIGN_KEYS.get(column) or choose(
                ["accounts", "opportunities"]
            )
            return _id(referenced_object, self._number(referenced_object))
        if column in ("email", "phone"):
            return self._contact_detail(column)
        factories = {
            INT: lambda: choose(
                [0, 1, 25, 59, 100, -61, 2**31 - 1 if column == "number_sent" else 33]
            ),
            MONEY: lambda: Decimal(choose(AMOUNTS)),
            BOOLEAN: lambda: self._chance(0.5),
            DATE: lambda: choose(DATES) if self._chance(0.5) else self._moment().date(),
            TIMESTAMP: self._moment,
        }
        return (
            factories[data_type]()
            if data_type in factories
            else choose(PICK_LISTS.get(column, TEXTS))
        )

    def _contact_detail(self, column: str) -> str:
        person_id = 0 if self._chance(0.3) else self.random.randrange(1, 250)
        email = f"p{person_id}@example.test"
        emails = [email, f" {email.upper()} ", f"\t{email}", f"p{person_id}", "a@b@c."]
        phones = [
            f"555-01{person_id:03}",
            f"(555) 01.{person_id:03}",
            f"{person_id}",
            "n/a",
        ]
        return self.random.choice(emails if column == "email" else phones)

    def _number(self, object_name: str) -> int:
        """Return a skewed random row index: about a third are the hot key, and a few do not exist in the table."""
        return (
            0
            if self._chance(0.35)
            else self.random.randrange(ROWS[object_name] * 11 // 10)
        )

    def _moment(self) -> datetime:
        if self._chance(0.2):
            return self.random.choice(TIMESTAMPS)
        return datetime(2023, 10, 1) + timedelta(
            seconds=self.random.randrange(680 * 86400)
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

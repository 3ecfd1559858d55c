"""Generate small input tables full of edge cases. All data is synthetic, including the corrupted text.

The data uses few people, few distinct timestamps and many boundary values, so that ties, duplicates,
orphaned ids and exact timeouts are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from gatehouse.records.application import APPLICATION_FIELDS
from gatehouse.records.shape import format_path, walk_fields
from tests.builders import (
    SAMPLE_UUID,
    MISSING,
    make_application,
    timestamp_at,
    write_input_file,
    make_nino,
)

NINOS = [make_nino(number) for number in range(40)]
RAW_NINOS = [
    *NINOS,
    *[NINOS[0]] * 20,
    None,
    "",
    "ab000003c",
    " AB 00 00 04 C\t",
    "AB\f000005C",
    "ſb000006c",
]
FIELD_PATHS = [format_path(keys) for keys, _ in walk_fields(APPLICATION_FIELDS)]

EDGE_CASE_VALUES = [
    MISSING,
    None,
    7,
    -1.5,
    True,
    [],
    ["x"],
    {},
    {"nino": "x"},
    "",
    " \t ",
    "x" * 36,
    "𠮷" * 26,
    'a": 1',
]
EDGE_CASE_FIELDS = {
    "/forename": [
        "\x01 Ro\x0b\x0cbin\f",
        "Ro\fbin",
        'R\x1fo\\b"in/',
        "\xa0Robin",
        "ROBYN",
        "Röbin",
        "Rob",
        "Ro𠮷in",
    ],
    "/dateOfBirth": [
        "19900231",
        "20000230",
        "00000101",
        "00010101",
        "15821010",
        "18000101",
        "17991231",
        "20250204",
    ],
    "/nino": ["XX999999X", "ab000003c", "AB 00 00 04 C\n", "\x00"],
    "/contactDetails/countryCode": [
        "GB-ENG",
        "GB-SCT-N",
        "oThEr",
        "other-x",
        "ES-29",
        " G B ",
        "gb",
        "-ENG",
        "GRG",
    ],
    "/contactDetails/email": [
        None,
        "A@EXAMPLE.COM",
        "a@example.com",
        "a@b@c",
        "a@b\n",
        "a\r@b",
        " a@example.com",
        "@",
    ],
    "/contactDetails/postcode": ["", "zz1 1zz", "YY22YY"],
    "/nbaDetails/sortCode": [
        "12_34 56",
        "123456",
        "12345",
        "𠮷2-3456",
        "--",
        "12\f3456",
    ],
    "/nbaDetails/rollNumber": ["R-1 0/2", "r-10/2", "a&b!"],
    "/title": ["Mx", 3, {"forename": 1}],
    "/contactDetails/geo.zone": [1],
    "/nbaDetails/": [None],
    "/Nino": ["x"],
}
EDGE_CASE_BODIES = [
    None,
    "",
    " \n",
    "null",
    "42",
    '"text"',
    "[]",
    "{}",
    "{'nino': 'x'}",
    '{"nino": "x",}',
    '{"nino": NaN}',
]
REPLY_BODIES = [
    *EDGE_CASE_BODIES,
    *(
        json.dumps({"accountNumber": number})
        for number in ("0001", "0002", "0003", "", 12, None)
    ),
    *(
        json.dumps({"ucClaimant": uc_claimant, "withinThreshold": within_threshold})
        for uc_claimant in ("Y", "n", 1)
        for within_threshold in ("N", None)
    ),
    *(
        json.dumps({"error": error})
        for error in (None, "AB000001C", [], {"errorMessage": "m"})
    ),
    *(
        json.dumps(
            {
                "error": {
                    "errorMessageId": message_id,
                    "errorMessage": "AB000001C",
                    "errorDetail": "",
                }
            }
        )
        for message_id in ("i", None, 4)
    ),
    '{"Error": {}}',
    "<html>  xxab000002cAB000003C\n a@b.c@d AB 00-00 01 C " + "é" * 130,
]
MESSAGES = [
    None,
    "",
    " \t\x00",
    "\f a\fb \x0b c\r\n\xa0\x01",
    "xAB000001CAB000002C ＡＢ000001C ab-00-00-01-c a.b+c@d.e@f",
    "Feature a-1 (enabled: true) executed in 999d 23h",
    "x Feature a-1 (enabled: false) executed in 1m 2ms",
    "Feature a-1 (enabled: true) executed in 5μs 5μs",
    "Feature b (enabled: true) executed in 0ns\n",
    "Feature b (enabled: True) executed in 1000ns",
]
ROUTES = {
    "create": ("POST", "/create-account"),
    "update_email": ("PUT", "/update-email"),
    "query": ("GET", "/account-services/account"),
    "claimant_check": ("GET", "/claimant-check"),
    "Create": ("GET", "/account-services/"),
}
AUTH_CASES = [
    *[("GovernmentGateway", None)] * 20,
    ("PrivilegedApplication", None),
    ("governmentgateway", None),
    (None, None),
    ("GovernmentGateway", ""),
    (None, "BearerTokenExpired"),
    (None, "InsufficientEnrolments"),
]
HEADERS = [
    None,
    [],
    [
        None,
        {"name": None, "value": "v"},
        {"name": "X-Correlation-ID", "value": "visit-1"},
    ],
    [{"name": "x-correlation-id", "value": "visit-2"}],
    *(
        [
            {"name": "X-Correlation-ID", "value": value}
            for value in (first_value, "visit-3")
        ]
        for first_value in (None, "", "visit-2")
    ),
]
THRESHOLDS = [
    650.0,
    650.0,
    604.17,
    0.0,
    -1.0,
    1e7,
    12345678.9,
    2e23,
    5e-4,
    None,
    float("nan"),
    float("-inf"),
]
RULES = [
    ("/forename", 4, 5, "^[A-Za-z]+$"),
    ("/forename", None, None, "("),
    ("/forename", None, None, r"[$]|\$|n$"),
    ("/contactDetails/phoneNumber", None, None, "^[0-9]+$"),
    ("/contactDetails", 1, None, None),
    ("/dateOfBirth", None, None, "^19.*28$"),
    ("/middleName", 1, 26, None),
    ("/surname", None, None, ""),
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.tables: dict[str, list[dict]] = {}

    def log(self, table: str, **row) -> None:
        """Append a row to a log table, randomly dropping, duplicating or delaying it."""
        delay = timedelta(
            seconds=self.pick(
                [0, 0, 0, 1, 1, 1, 600, 601, 3600, 3601, 200_000, -90_000]
            )
        )
        row["logged_at"] = (row["ts"] + delay).replace(microsecond=0)
        self.tables.setdefault(table, []).extend(
            [row] * self.pick([0, *[1] * 15, 2, 3])
        )

    def instant(self) -> datetime:
        return timestamp_at(
            days=self.pick([0, 0, 1, 8, 21, 22]),
            minutes=self.pick([-1, 0, 0, 5, 10, 15, 30, 61]),
            microseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def body(self) -> str | None:
        person_id = self.pick([0] * 15 + list(range(len(NINOS))))
        overrides = {
            "/nino": NINOS[person_id],
            "/surname": self.pick(["Marsh", "Marsh", "Marshe", "Mash", "Field"]),
            "/contactDetails/email": f"home{person_id // 2}@example.com",
            "/contactDetails/phoneNumber": (
                f"0{(person_id + 1) // 2}" + self.pick(["", "", "\n"])
                if person_id % 11
                else ""
            ),
            "/nbaDetails/accountNumber": str(person_id if person_id < 35 else 0),
            "/systemId": self.pick(["web", "desk", MISSING]),
        }
        for path in self.random.sample(
            sorted(EDGE_CASE_FIELDS), self.pick([0, 0, 1, 2])
        ):
            overrides[path] = self.pick(EDGE_CASE_FIELDS[path])
        for path in self.random.sample(FIELD_PATHS, self.pick([0, 0, 0, 0, 1, 3])):
            overrides[path] = self.pick(EDGE_CASE_VALUES)
        text = json.dumps(
            make_application(overrides),
            **self.pick([{}, {"indent": 1}, {"separators": (" ,", " :\t")}]),
        )
        return self.pick(
            [
                *[text] * 20,
                text[:-9],
                f"[{text}]",
                text.replace("surn", r"surn"),
                self.pick(EDGE_CASE_BODIES),
            ]
        )

    def request(self, request_id: int) -> None:
        operation = self.pick(
            [
                *["create", "update_email"] * 8,
                *["query", "claimant_check"] * 5,
                "Create",
            ]
        )
        base_row = {"request_id": request_id, "ts": self.instant()}
        raw_nino = self.pick(RAW_NINOS)
        method, path = ROUTES[self.pick([*[operation] * 40, *ROUTES])]
        auth = dict(zip(("auth_provider", "auth_reason"), self.pick(AUTH_CASES)))
        caller = self.pick([None, "monitor", "monitor", "desk", "Desk"])
        self.log(
            "access_log",
            **base_row,
            **auth,
            method=method,
            path=path,
            caller=caller,
            headers=self.pick(HEADERS),
        )
        if operation == "query":
            nino_values = self.pick(
                [[raw_nino], [raw_nino], [raw_nino, raw_nino, NINOS[1]], [], None]
            )
            params = self.pick(
                [
                    {},
                    {"Nino": [raw_nino]},
                    *[{"nino": nino_values, "version": ["", None]}] * 6,
                ]
            )
            resource = self.pick(["account", "transactions", "transactions", "Account"])
            self.log("account_queries", **base_row, resource=resource, params=params)
        elif operation == "claimant_check":
            transaction_id = self.pick(
                [*[SAMPLE_UUID] * 6, SAMPLE_UUID.upper(), f"{SAMPLE_UUID}\n", None]
            )
            self.log(
                "claimant_checks",
                **base_row,
                nino=raw_nino,
                transaction_id=transaction_id,
                threshold=self.pick(THRESHOLDS),
            )
        else:
            self.log("applications", **base_row, operation=operation, body=self.body())
        self.log("provider_calls", **base_row, operation=operation, nino=raw_nino)
        for reply_index in range(self.pick([0, 1, 1, 1, 2, 3])):
            self.reply(
                request_id,
                reply_index,
                base_row["ts"],
                self.pick([*[operation] * 30, *ROUTES]),
                raw_nino,
            )

    def reply(
        self,
        request_id: int,
        reply_index: int,
        sent_at: datetime,
        operation: str,
        raw_nino: str | None,
    ) -> None:
        success_reply = (
            (201, '{"accountNumber": "0002"}')
            if operation == "create"
            else (200, '{"ucClaimant": "Y"}')
        )
        self.log(
            "provider_replies",
            reply_id=request_id * 10 - reply_index,
            request_id=request_id,
            ts=sent_at
            + timedelta(
                microseconds=self.pick(
                    [-1, 0, 1, 250_000, 250_000, 60_000_000, 60_000_001]
                )
            ),
            operation=operation,
            nino=raw_nino,
            upstream_status=self.pick(
                [
                    *[success_reply[0]] * 5,
                    200,
                    204,
                    400,
                    400,
                    409,
                    500,
                    503,
                    503,
                    None,
                    None,
                ]
            ),
            response_body=self.pick(
                [success_reply[1], self.pick(REPLY_BODIES), self.pick(REPLY_BODIES)]
            ),
            transport_error=self.pick([None, "Lost AB000001C after 60 s"]),
            elapsed_ns=self.pick(
                [None, -5, 0, 3000, 700_000_000_000_040, self.random.randrange(10**9)]
            ),
        )

    def snapshots(self) -> None:
        emails = [None, "home0@example.com", "old@example.com"]
        self.tables["accounts"] = [
            {
                "nino": nino,
                "opened_at": self.instant(),
                "email": self.pick(emails),
                "blocked": index % 5 == 1,
            }
            for index, nino in enumerate(NINOS[::3])
        ]
        earnings = [
            None,
            *map(
                Decimal,
                (
                    "0",
                    "-3",
                    "25",
                    "25.01",
                    "604.17",
                    "650",
                    "650.01",
                    "2000",
                    "9999999999999",
                ),
            ),
        ]
        self.tables["claimants"] = [
            {"nino": nino, "earnings": self.pick(earnings)}
            for nino in [*NINOS[:30], ""]
        ]
        columns = ("path", "min_length", "max_length", "pattern")
        self.tables["proposed_rules"] = [
            {"rule_id": i, **dict(zip(columns, rule))} for i, rule in enumerate(RULES)
        ]
        for index in range(200):
            amount = self.pick(
                [None, Decimal("12.34"), Decimal("-50"), Decimal("9999999999999999.99")]
            )
            holder_nino = self.pick([NINOS[0], self.pick(NINOS)])
            self.log(
                "account_transactions",
                entry_id=-index,
                nino=holder_nino,
                ts=self.instant(),
                amount=amount,
            )
            self.log(
                "service_logs",
                log_id=index,
                ts=self.instant(),
                message=self.pick(MESSAGES),
            )


def write_edge_case_tables(
    input_dir: Path, seed: int = 0, num_requests: int = 1500
) -> None:
    generator = _EdgeCaseGenerator(seed)
    for request_id in generator.random.sample(range(num_requests), num_requests):
        generator.request(request_id)
    generator.snapshots()
    for table, rows in generator.tables.items():
        write_input_file(input_dir, table, rows)

"""A small forum that is as awkward as the tables' keys allow. All content is made up for the tests.

Times crowd around midnights, month ends and the limits of the rules. Ids are empty, blank or beyond
Latin. One account holds a third of the log, and one topic a third of the references.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from boardpulse.model import EVENT_TYPES
from tests.builders import Record, parse_time

BUSY_USER, BUSY_TOPIC = "busy", "pinned"
EDGE_CASE_IDS = ["", " ", "u1 ", "U1", "～", "\U0001f600", "null", "it's"]
USER_IDS = [*EDGE_CASE_IDS, *[f"u{number}" for number in range(40)]]
TOPIC_IDS = [*EDGE_CASE_IDS, *[f"t{number}" for number in range(30)]]
MESSAGE_IDS = [*EDGE_CASE_IDS, *[f"m{number}" for number in range(250)]]

DAYS = """05-17 05-18 05-30 05-31 06-01 06-02 06-04 06-19 06-20 06-21 06-22 06-23 06-24 06-27 06-28
    06-29 06-30 07-01 07-02 07-12 07-13 07-15 07-16 07-19""".split()
DELIVERY_DAYS = "06-03 06-30 07-01 07-19 07-20 07-31 08-01".split()
OUTAGE_DAYS = ("06-23", "06-24")
CLOCK_TIMES = [
    "00:00",
    "00:00",
    "05:59:59.999999",
    "12:00",
    "23:30",
    "23:55",
    "23:59:59.999999",
]
ONE_MICROSECOND = timedelta(microseconds=1)
EVENT_GAPS = [
    *[ONE_MICROSECOND, timedelta(seconds=1), timedelta(seconds=90)] * 3,
    *[
        timedelta(minutes=limit) + offset * ONE_MICROSECOND
        for limit in (5, 10, 30)
        for offset in (0, 1)
    ],
    timedelta(hours=24),
]

NAMES = [None, None, None, "", " ", "Ann", "Ann", "Bo ", "Ж" * 50, "\U0001f600" * 50]
EMAILS = [None, "", *"a@x.test A@X.test ä@x.test Ä@x.test k1".split(), "a@x.test "]
TEXTS = ["", " ", "hello", "hello", 'a "quote",\r\nand a break\t', "\U0001f600" * 3000]
DETAILS = [
    *["{}"] * 60,
    *['{"code": 500, "reason": "timeout"}'] * 8,
    *[
        None,
        None,
        "",
        "{",
        "{'reason': 'x'}",
        '{"reason": "x"} tail',
        "[1, 2]",
        "7",
        "null",
    ],
    *['{"reason": 5}', '{"reason": null}', '{"Reason": "x"}', '{"a": {"reason": "x"}}'],
    *[
        '[{"reason": "x"}]',
        '{"reason": ""}',
        '{"r\\u0065ason": "\\u00e9 \\n"}',
        '{"cookie": ""}',
    ],
    ' {"trace": [1, {"a": []}], "reason": "null"} ',
]


class _RecordFactory(random.Random):
    def rarely(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def user_id(self) -> str:
        return BUSY_USER if self.random() < 1 / 3 else self.choice(USER_IDS)

    def topic_id(self) -> str:
        return BUSY_TOPIC if self.random() < 1 / 3 else self.choice(TOPIC_IDS)

    def time(self, days: list[str]) -> datetime:
        return parse_time(f"{self.choice(days)} {self.choice(CLOCK_TIMES)}")

    def log_row(
        self, user_id: str, log_time: datetime, event_type: str, error_rate: float
    ) -> Record:
        object_type = next(
            (kind for kind in ("topic", "message") if kind in event_type), None
        )
        object_id = {"topic": self.topic_id(), "message": self.choice(MESSAGE_IDS)}.get(
            object_type
        )
        is_outage = log_time.strftime("%m-%d") in OUTAGE_DAYS
        response = (
            "error" if self.random() < max(error_rate, 0.7 * is_outage) else "success"
        )
        cookie = f'{{"cookie": "k{self.randrange(900)}"}}'
        return {
            "user_id": user_id,
            "event_type": self.rarely(
                event_type, "Login", "logout ", "", "edit_topic", "all"
            ),
            "object_type": self.rarely(
                object_type, None, "topic", "message", "poll", ""
            ),
            "object_id": self.rarely(object_id, None, "nowhere"),
            "server_response": self.rarely(response, "ERROR", "timeout", ""),
            "response_details": self.rarely(self.choice(DETAILS), cookie),
            "log_time": log_time,
        }

    def log(self, days: list[str], visits: int) -> list[Record]:
        """Generate log rows in random order, possibly with duplicate keys."""
        event_profiles = [EVENT_TYPES] * 4 + [
            ["login"],
            ["login", "logout"],
            ["view_topic"],
        ]
        rows = []
        for _ in range(visits):
            user_id = self.user_id()
            log_time = self.time(days)
            event_types = self.choice(event_profiles)
            error_rate = self.choice([0.1, 0.1, 0.1, 0.95])
            for _ in range(self.randint(1, 14)):
                rows.append(
                    self.log_row(
                        user_id, log_time, self.choice(event_types), error_rate
                    )
                )
                log_time += self.choice(EVENT_GAPS)
        return self.sample(rows, len(rows))

    def user(self, user_id: str) -> Record:
        email = self.choice(EMAILS) if self.random() < 0.3 else f"{user_id}@x.test"
        profile = {"username": self.choice(NAMES), "email": email}
        return {"user_id": user_id, **profile, "created_at": self.time(DAYS[:2])}

    def topic(self, topic_id: str) -> Record:
        return {
            "id": topic_id,
            "user_id": self.rarely(self.user_id(), None),
            "title": self.choice(TEXTS),
            "is_deleted": self.choice([None, True, False, False]),
            "created_at": self.rarely(
                self.time(DAYS), None, parse_time("01-01"), parse_time("12-31")
            ),
        }

    def message(self, message_id: str, days: list[str]) -> Record:
        return {
            "id": message_id,
            "topic_id": self.rarely(self.topic_id(), None, "nowhere"),
            "user_id": self.rarely(self.user_id(), None, "nobody"),
            "content": self.choice(TEXTS),
            "created_at": self.rarely(self.time(days) + self.choice(EVENT_GAPS), None),
        }

    def delivery(self, rows: list[Record]) -> list[Record]:
        """The rows as damaged records with gaps in their numbers, some of them delivered again."""
        records = [
            {
                "record_no": (index - 20) * 5_000,
                "batch_id": index // 3,
                "received_at": self.time(DELIVERY_DAYS)
                + self.choice([0, 1, 2]) * ONE_MICROSECOND,
                **{name: value for name, value in row.items() if self.random() > 0.02},
            }
            for index, row in enumerate(rows)
        ]
        records += self.choices(records, k=len(records) // 10) + records[-1:] * 30
        return self.sample(records, len(records))


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    factory = _RecordFactory(seed)
    logs_by_key = {
        (row["user_id"], row["log_time"]): row for row in factory.log(DAYS, visits=600)
    }
    logs = list(logs_by_key.values())
    new_logs = factory.log(DELIVERY_DAYS, visits=200)
    new_logs += [
        {**row, "server_response": "error"}
        for row in factory.sample(logs + new_logs, 150)
    ]

    new_users = [factory.user(factory.user_id()) for _ in range(120)]
    new_users += [
        {**factory.user("u1"), "username": "n" * 51},
        {**factory.user("u2"), "email": "e" * 100 + " "},
        {"user_id": "u3"},
    ]
    new_messages = [
        factory.message(factory.choice(MESSAGE_IDS), DELIVERY_DAYS) for _ in range(100)
    ]
    delays = [-ONE_MICROSECOND, 0 * ONE_MICROSECOND, *EVENT_GAPS]
    new_messages += [
        factory.message(row["object_id"], DAYS)
        | {"created_at": row["log_time"] + factory.choice(delays)}
        for row in new_logs
        if row["event_type"] == "write_message"
    ]
    stored_users = [
        factory.user(user_id) for user_id in [*USER_IDS[:-6], "quiet", "idle"]
    ]
    return {
        "forum_logs": logs,
        "forum_users": [*stored_users, factory.user(BUSY_USER) | {"username": "Robot"}],
        "forum_topics": [
            factory.topic(topic_id) for topic_id in [BUSY_TOPIC, *TOPIC_IDS[:-6]]
        ],
        "forum_messages": [
            *[factory.message(message_id, DAYS) for message_id in MESSAGE_IDS[:180]],
            factory.message("farewell", DAYS) | {"user_id": "quiet"},
        ],
        "incoming_logs": factory.delivery(new_logs),
        "incoming_users": factory.delivery(new_users),
        "incoming_topics": factory.delivery(
            [factory.topic(factory.topic_id()) for _ in range(80)]
        ),
        "incoming_messages": factory.delivery(new_messages),
        "user_deletions": [
            {"user_id": user_id}
            for user_id in ["quiet", "quiet", "idle", "", "u39", "who", None]
        ],
    }

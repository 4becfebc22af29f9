"""Sample log events and their expected report, small enough to verify by hand."""

from __future__ import annotations

from tests.builders import make_log_row, on, user

USERS = [
    user("u1", "Ann"),
    user("u2", "Bo"),
    user("u3"),
    user("u4", "Cy"),
    user("u5", "Di"),
]

ERROR_RESPONSE = {"server_response": "error"}

LOG_EVENTS = [
    make_log_row("u1", "05-31 08:00", "registration"),
    make_log_row("u1", "05-31 08:10", "login"),
    make_log_row("u1", "05-31 08:15", "create_topic"),
    make_log_row("u1", "05-31 08:20", "write_message"),
    make_log_row("u1", "05-31 08:30", "logout"),  # 1,200-second session.
    make_log_row(
        "u4", "05-31 09:00", "registration"
    ),  # No further activity from this user.
    make_log_row("u5", "05-31 10:00", "first_visit"),
    make_log_row("u2", "05-31 23:50", "login"),
    make_log_row("u2", "05-31 23:55", "create_topic"),
    make_log_row("u2", "06-01 00:00", "create_topic"),
    make_log_row(
        "u2", "06-01 00:20", "logout"
    ),  # 1,800-second session spanning midnight.
    make_log_row("u2", "06-01 00:25", "logout"),  # Dropped: repeated logout.
    make_log_row("u1", "06-01 09:00", "login"),
    make_log_row("u1", "06-01 09:05", "login"),
    make_log_row("u1", "06-01 09:06", "create_topic", **ERROR_RESPONSE),
    make_log_row("u1", "06-01 09:07", "write_message"),
    make_log_row(
        "u1", "06-01 09:15:03", "logout"
    ),  # 603-second session, from the latest login.
    make_log_row("u1", "06-01 09:20", "create_topic"),  # Warning: user is logged out.
    make_log_row("u3", "06-01 10:00", "write_message"),
    make_log_row(
        "u3", "06-01 10:01", "create_topic", **ERROR_RESPONSE
    ),  # Dropped: unregistered user.
    make_log_row("u5", "06-01 11:00", "registration"),
    make_log_row(
        "u5", "06-02 07:00", "logout", **ERROR_RESPONSE
    ),  # Warning: no preceding login.
    make_log_row(
        "u5", "06-02 07:30", "create_topic", **ERROR_RESPONSE
    ),  # Warning: user is logged out.
    make_log_row("u3", "06-02 08:00", "write_message", **ERROR_RESPONSE),
    make_log_row("u3", "06-02 08:01", "view_topic"),
    make_log_row("u1", "06-04 12:00", "delete_topic"),  # Follows a day without logs.
]

EXPECTED_REPORT = [
    (on("05-31"), 2, 0.0, 1, None, 1200, None),
    (on("06-01"), 1, 50.0, 2, 50.0, 1201, 50.0),
    (on("06-02"), 0, 100.0, 1, -200 / 3, None, 100.0),
    (on("06-04"), 0, None, 0, None, None, None),
]

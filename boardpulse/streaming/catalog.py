"""Registry of streaming job factories by name. Each takes a store and a dedicated job directory."""

from __future__ import annotations

from collections.abc import Callable

from boardpulse.operators.extracts import get_member_ids
from boardpulse.sources.store import ForumStore
from boardpulse.streaming.alerts import HourlyAlerts
from boardpulse.streaming.holding import ForeignKeyBuffer
from boardpulse.streaming.ingest import LogIngest
from boardpulse.streaming.matching import MessageMatcher
from boardpulse.streaming.monitors import BusyTopicMonitor, LateRowMonitor
from boardpulse.streaming.report import IncrementalReport
from boardpulse.streaming.runner import StreamJob
from boardpulse.streaming.sessions import LoginState, SessionTracker

STREAM_JOBS: dict[str, Callable[[ForumStore, str], StreamJob]] = {
    "ingest": lambda store, job_dir: LogIngest(store.spark, job_dir, store),
    "report": lambda store, job_dir: IncrementalReport(
        store.spark, job_dir, store.users.read()
    ),
    "alerts": lambda store, job_dir: HourlyAlerts(
        store.spark, job_dir, get_member_ids(store.users.read())
    ),
    "sessions": lambda store, job_dir: SessionTracker(store.spark, job_dir),
    "login-state": lambda store, job_dir: LoginState(store.spark, job_dir),
    "busy-topics": lambda store, job_dir: BusyTopicMonitor(store.spark, job_dir),
    "message-matching": lambda store, job_dir: MessageMatcher(store.spark, job_dir),
    "late-rows": lambda store, job_dir: LateRowMonitor(store.spark, job_dir),
    "hold-for-parents": lambda store, job_dir: ForeignKeyBuffer(
        store.spark, job_dir, store.users.read(), store.topics.read()
    ),
}

"""Workplace attendance labelling and desk-capacity planning on Apache Spark."""

from deskledger.period import Period
from deskledger.plans.estate import Estate
from deskledger.plans.tap_history import TapHistory
from deskledger.runtime import build_session
from deskledger.settings import LabelRules, Settings, SizingPolicy
from deskledger.sources.readers import Sources
from deskledger.sources.store import Store

__all__ = [
    "Estate",
    "LabelRules",
    "Period",
    "Settings",
    "SizingPolicy",
    "Sources",
    "Store",
    "TapHistory",
    "build_session",
]

"""Detect unexpected sysadmin logins in the audit log of a fleet of database servers."""

from nightporter.plans.detection import Detection
from nightporter.session import build_session
from nightporter.settings import Schedule, Settings
from nightporter.sources.inputs import Inputs, Source

__all__ = ["Detection", "Inputs", "Schedule", "Settings", "Source", "build_session"]

"""Clean, load and analyse school CSV exports with Spark."""

from rollcall.session import build_session
from rollcall.settings import Settings
from rollcall.workspace import Workspace

__all__ = ["Settings", "Workspace", "build_session"]

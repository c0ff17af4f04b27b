"""Ball-by-ball cricket analytics on Apache Spark."""

from creaseline.scorebook import Scorebook
from creaseline.session import build_session

__all__ = ["Scorebook", "build_session"]

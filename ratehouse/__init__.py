"""An exchange-rate warehouse on PySpark: raw log, staging, marts, data tests and analytics."""

from ratehouse.session import build_session
from ratehouse.settings import Settings
from ratehouse.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "build_session"]

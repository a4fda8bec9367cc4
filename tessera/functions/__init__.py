"""Column helpers used across the warehouse jobs."""

from tessera.functions import geo, numeric, text, time

__all__ = ["geo", "numeric", "text", "time"]

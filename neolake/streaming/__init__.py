"""Structured Streaming jobs that read from the landing directories.

Each returns a ``DataStreamWriter`` with its checkpoint location set inside the target lake. Start it with any
trigger, or use :func:`catch_up` from a scheduler. Replaying a micro-batch after a restart is idempotent.
"""

from neolake.streaming.sinks import catch_up

__all__ = ["catch_up"]

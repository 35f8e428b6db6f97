"""Structured Streaming versions of the cleaning jobs.

Every query is checkpointed and resumable. Runs use ``availableNow``
triggers: they process what has arrived and stop, which also suits
scheduled runs; a continuously running deployment uses a processing-time
trigger with the same plans."""

"""Structured Streaming forms of the refresh and its monitors.

Each job reads landed inputs as file streams, keeps its progress and state
in a checkpoint folder, and can be stopped and restarted at any point: a
restart neither repeats nor skips input.  Jobs run with an ``availableNow``
trigger (consume what has landed, then stop), so they fit a scheduler as
well as a long-running cluster.
"""

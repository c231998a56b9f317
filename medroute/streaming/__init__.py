"""Structured Streaming jobs: the routing and prime flows and windowed reports
run continuously with checkpointed progress and state."""

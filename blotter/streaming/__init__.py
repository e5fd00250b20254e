"""Streaming jobs that update lake tables as files arrive and resume from their checkpoints."""

"""Structured Streaming jobs.

Each job is a function that returns a configured ``DataStreamWriter``. Pass it to
:func:`chargesift.streaming.runner.run_available_now` to process the available data and stop, or to
:func:`chargesift.streaming.runner.start` to keep it running. In stored data, ``portion`` refers to a micro-batch.
All jobs process micro-batches idempotently, so they can be stopped at any time.
"""

"""Structured Streaming jobs that read from a landing directory.

Each ``start_*`` function takes a streaming DataFrame and an output root, stores its checkpoint under
that root and returns the running query. By default it processes the available data and stops; with
``every="1 minute"`` it runs on a processing-time trigger. No job uses a watermark: meter clocks can be
off by years, and late-arriving trips must always be counted.
"""

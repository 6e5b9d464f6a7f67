"""Structured Streaming jobs that keep normalized tables up to date and monitor their dependencies.

Each job is an object bound to one output folder. ``writer(stream)`` returns a ``DataStreamWriter``
to start with any trigger, and the job's other methods read the results stored so far. The
checkpoint is stored in the same folder, so a restarted job neither loses nor duplicates rows.

No job uses a watermark: late-arriving data is always processed, so state is retained indefinitely.
"""

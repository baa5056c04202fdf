"""Structured Streaming jobs.

Each job has two entry points. A ``*_job`` function takes any file or broker stream with the
table's schema and returns a :class:`~finishline.streaming.job.StreamJob` that can be started
with any trigger. A ``stream_*`` function streams the table from a data folder, processes all
available data and returns the stored result. Calling it again with the same ``output_dir``
resumes from the checkpoint.
"""
